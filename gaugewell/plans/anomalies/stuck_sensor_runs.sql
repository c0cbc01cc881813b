WITH steps AS (
    SELECT *, value <> lag(value) OVER series OR event_time > lag(event_time) OVER series + INTERVAL 10 SECOND AS breaks
    FROM good_readings
    WINDOW series AS (PARTITION BY device_id, metric ORDER BY event_time, reading_id)
)
SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, device_id, metric,
       min(event_time) AS start_time, max(event_time) AS end_time, min(value) AS stuck_value, count(*) AS reading_count
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY device_id, metric ORDER BY event_time, reading_id) AS run
    FROM steps
)
GROUP BY device_id, metric, run
HAVING reading_count >= 8
