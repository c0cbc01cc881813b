WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, round(value * 100) AS level, count(*) OVER (PARTITION BY device_id, metric) AS total,
           row_number() OVER (PARTITION BY device_id, metric ORDER BY event_time, reading_id) AS n
    FROM good_readings
), walk AS (
    SELECT device_id, metric, n, level AS kept_level, event_time AS kept_time, 'first' AS reason
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT device_id, metric, n, if(why IS NULL, kept_level, level), if(why IS NULL, kept_time, event_time), why
    FROM (
        SELECT r.*, kept_level, kept_time,
               CASE WHEN abs(level - kept_level) > hi - lo THEN 'change'
                    WHEN event_time >= kept_time + INTERVAL 60 SECOND THEN 'heartbeat' END AS why
        FROM walk w JOIN numbered r ON r.device_id = w.device_id AND r.metric = w.metric AND r.n = w.n + 1
    )
)
SELECT reading_id, device_id, metric, event_time, value, reason,
       lead(n, 1, total + 1) OVER (PARTITION BY device_id, metric ORDER BY n) - n AS represented_count
FROM walk JOIN numbered USING (device_id, metric, n)
WHERE reason IS NOT NULL
