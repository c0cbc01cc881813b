SELECT device_id, metric, max(event_time) AS last_event_time,
       (epoch_us(TIMESTAMP '2024-03-06 12:00:30') - epoch_us(last_event_time)) / 1e6 AS age_seconds,
       age_seconds <= 10 AS passed
FROM sensor_readings_raw
WHERE event_time <= TIMESTAMP '2024-03-06 12:00:30'
GROUP BY device_id, metric
