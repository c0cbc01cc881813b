WITH counted AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) + INTERVAL 10 SECOND AS wakes
    FROM sensor_readings WHERE arrival_time BETWEEN timestamp AND timestamp + INTERVAL 30 SECOND
)
SELECT device_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS reading_count,
       count(*) - count(value) AS null_count, count(DISTINCT metric) AS metric_count
FROM (SELECT *, count(*) FILTER (wakes) OVER (PARTITION BY device_id ORDER BY timestamp) AS session FROM counted)
GROUP BY device_id, session
HAVING session_end + INTERVAL 40 SECOND <= (SELECT max(timestamp) FROM counted)
