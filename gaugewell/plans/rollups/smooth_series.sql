WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY device_id, metric ORDER BY t) > 600000000, true) AS restarts
    FROM series_points
), walk AS (
    SELECT *, value AS smoothed FROM points WHERE restarts
    UNION ALL
    SELECT p.*, p.value + pow(0.5, (p.t - w.t) / 30e6) * (w.smoothed - p.value)
    FROM walk w JOIN points p ON p.device_id = w.device_id AND p.metric = w.metric AND p.t = w.next_t
    WHERE NOT p.restarts
)
SELECT device_id, metric, event_time, value, smoothed FROM walk
