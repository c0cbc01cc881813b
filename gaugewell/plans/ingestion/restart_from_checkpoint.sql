SELECT day, device_id, count(*) AS row_count, count(DISTINCT reading_id) AS distinct_ids,
       count(*) - count(value) AS null_values, max(event_time) AS last_event_time
FROM (
    SELECT day, device_id, reading_id, value, event_time FROM sensor_readings_raw
    UNION ALL
    SELECT strftime(timestamp, '%Y-%m-%d'), device_id, reading_id, value, timestamp
    FROM sensor_readings WHERE arrival_time >= TIMESTAMP '2024-03-06 12:00:30'
)
GROUP BY ALL
