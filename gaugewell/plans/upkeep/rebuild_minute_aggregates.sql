SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, device_id,
       metric, count(*) AS reading_count, count(value) AS value_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, strftime(window_start, '%Y-%m-%d') AS day
FROM sensor_readings_raw JOIN metric_specs USING (metric)
WHERE value IS NULL OR value BETWEEN lo AND hi
GROUP BY window_start, device_id, metric
