SELECT date_trunc('minute', timestamp) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, device_id,
       metric, count(*) AS reading_count, count(value) AS value_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, strftime(window_start, '%Y-%m-%d') AS day
FROM (
    FROM sensor_readings JOIN metric_specs USING (metric)
    WHERE (value IS NULL OR value BETWEEN lo AND hi) AND arrival_time BETWEEN timestamp AND timestamp + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY reading_id, timestamp ORDER BY arrival_time, partition_id, msg_offset) = 1
)
GROUP BY window_start, device_id, metric
