SELECT device_id, metric, lag(event_time) OVER (PARTITION BY device_id, metric ORDER BY event_time) AS gap_start,
       event_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM sensor_readings_raw
QUALIFY gap_seconds > 10
