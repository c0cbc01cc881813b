WITH marks AS (
    SELECT device_id, metric, timestamp, bool_or(value NOT BETWEEN lo AND hi) AS bad
    FROM sensor_readings JOIN metric_specs USING (metric)
    WHERE isfinite(value) AND arrival_time BETWEEN timestamp AND timestamp + INTERVAL 30 SECOND
    GROUP BY ALL
), streaks AS (
    SELECT *, CASE WHEN bad = lag(bad) OVER series AND bad = lag(bad, 2) OVER series THEN bad END AS decision
    FROM marks WHERE timestamp + INTERVAL 30 SECOND < (SELECT max(timestamp) FROM marks)
    WINDOW series AS (PARTITION BY device_id, metric ORDER BY timestamp)
), states AS (
    SELECT *, coalesce(last_value(decision IGNORE NULLS) OVER series, false) AS is_open FROM streaks
    WINDOW series AS (PARTITION BY device_id, metric ORDER BY timestamp)
), changes AS (
    SELECT *, lag(is_open, 1, false) OVER (PARTITION BY device_id, metric ORDER BY timestamp) AS was_open FROM states
)
SELECT device_id, metric, min(timestamp) AS opened_at, max(timestamp) FILTER (NOT is_open) AS closed_at,
       2 + count(*) FILTER (bad) AS bad_count
FROM (
    SELECT *, count(*) FILTER (NOT was_open) OVER (PARTITION BY device_id, metric ORDER BY timestamp) AS alert
    FROM changes WHERE is_open OR was_open
)
GROUP BY device_id, metric, alert
