WITH levels AS (
    SELECT *, value - lag(value) OVER (PARTITION BY device_id ORDER BY event_time, reading_id) > 10 AS recharged
    FROM (SELECT DISTINCT * FROM sensor_readings_raw WHERE metric = 'BATTERY' AND value BETWEEN 0 AND 100)
)
SELECT device_id, cycle_number, min(event_time) AS start_time, max(event_time) AS end_time,
       first(value ORDER BY event_time, reading_id) AS start_value,
       last(value ORDER BY event_time, reading_id) AS end_value, count(*) AS reading_count,
       (start_value - end_value) / nullif((epoch_us(end_time) - epoch_us(start_time)) / 36e8, 0) AS drain_per_hour
FROM (
    SELECT *, 1 + count(*) FILTER (recharged) OVER (PARTITION BY device_id ORDER BY event_time, reading_id)
               AS cycle_number
    FROM levels
)
GROUP BY device_id, cycle_number
