-- The sums count twentieths of a hundredth, which keeps them whole.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, round(value * 100)::BIGINT AS x, round((hi - lo) * 100)::BIGINT AS extent, row_number() OVER series AS n,
           coalesce(event_time > lag(event_time) OVER series + INTERVAL 60 SECOND, true) AS resumes
    FROM good_readings
    WINDOW series AS (PARTITION BY device_id, metric ORDER BY event_time, reading_id)
), walk AS (
    SELECT device_id, metric, n, 1 AS seen, x AS total, 0::BIGINT AS up, 0::BIGINT AS down FROM numbered WHERE resumes
    UNION ALL
    SELECT device_id, metric, n, if(alarmed, 1, seen + 1), if(alarmed, x, if(seen < 10, total + x, total)),
           if(alarmed OR seen < 10, 0, greatest(0, up + 20 * x - 2 * total - extent)),
           if(alarmed OR seen < 10, 0, greatest(0, down - 20 * x + 2 * total - extent))
    FROM (
        SELECT r.*, seen, total, up, down, greatest(up, down) > 10 * extent AS alarmed
        FROM walk w JOIN numbered r ON r.device_id = w.device_id AND r.metric = w.metric AND r.n = w.n + 1
        WHERE NOT resumes
    )
)
SELECT reading_id, device_id, metric, event_time, value, total / 1000 AS baseline,
       if(up > 10 * extent, 'up', 'down') AS direction
FROM walk JOIN numbered USING (device_id, metric, n)
WHERE greatest(up, down) > 10 * extent
