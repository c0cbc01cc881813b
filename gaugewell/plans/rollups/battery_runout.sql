WITH levels AS (
    SELECT *, value - lag(value) OVER (PARTITION BY device_id ORDER BY event_time, reading_id) > 10 AS recharged
    FROM (SELECT DISTINCT * FROM sensor_readings_raw WHERE metric = 'BATTERY' AND value BETWEEN 0 AND 100)
), cycles AS (
    SELECT device_id, cycle, max(event_time) AS end_time, last(value ORDER BY event_time, reading_id) AS end_value,
           round(100 * (first(value ORDER BY event_time, reading_id) - end_value)) AS hundredths_used,
           (epoch_us(end_time) - epoch_us(min(event_time))) / 3.6e9 AS hours
    FROM (
        SELECT *, count(*) FILTER (recharged) OVER (PARTITION BY device_id ORDER BY event_time, reading_id) AS cycle
        FROM levels
    )
    GROUP BY device_id, cycle
)
SELECT device_id, max(end_time) AS last_seen, arg_max(end_value, cycle) AS level,
       sum(hundredths_used) / 100 / nullif(sum(hours), 0) AS drain_per_hour,
       CASE WHEN level <= 20 THEN 0 WHEN drain_per_hour > 0 THEN (level - 20) / drain_per_hour END AS hours_left
FROM cycles
GROUP BY device_id
