WITH judged AS (
    SELECT *, date_trunc('minute', event_time) AS minute,
           lo IS NOT NULL AND (value IS NULL OR value BETWEEN lo AND hi) AS accepted,
           NOT coalesce(event_time >= retired_at, false) AND row_number() OVER (PARTITION BY reading_id) = 1 AS stays
    FROM sensor_readings_raw LEFT JOIN metric_specs USING (metric) LEFT JOIN device_roster USING (device_id)
)
SELECT strftime(event_time, '%Y-%m-%d') AS day, device_id, metric, count(*) AS raw_before,
       count(*) FILTER (stays AND event_time >= TIMESTAMP '2024-03-04') AS raw_after,
       count(DISTINCT minute) FILTER (accepted) AS windows_before,
       count(DISTINCT minute) FILTER (accepted AND stays) AS windows_after,
       count(*) FILTER (accepted AND stays) AS reading_count, count(value) FILTER (accepted AND stays) AS value_count,
       min(value) FILTER (accepted AND stays) AS min_value, max(value) FILTER (accepted AND stays) AS max_value
FROM judged GROUP BY 1, device_id, metric
