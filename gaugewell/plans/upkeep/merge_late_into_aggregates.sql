SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, device_id,
       metric, count(*) AS reading_count, count(value) AS value_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, strftime(window_start, '%Y-%m-%d') AS day,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (
    SELECT device_id, metric, value, event_time, false AS is_new FROM sensor_readings_raw
    UNION ALL
    SELECT device_id, metric, value, timestamp, true
    FROM sensor_readings WHERE arrival_time >= TIMESTAMP '2024-03-06 12:00:30'
) JOIN metric_specs USING (metric)
WHERE value IS NULL OR value BETWEEN lo AND hi
GROUP BY window_start, device_id, metric
