WITH counted AS (
    SELECT coalesce(site, '(unknown)') AS site, metric, value, timestamp,
           date_trunc('minute', timestamp) - to_minutes(unnest(range(5))) AS window_start
    FROM sensor_readings JOIN metric_specs USING (metric) LEFT JOIN device_roster USING (device_id)
    WHERE value BETWEEN lo AND hi AND arrival_time BETWEEN timestamp AND timestamp + INTERVAL 30 SECOND
)
SELECT site, metric, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS value_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM counted
WHERE window_start + INTERVAL 330 SECOND <= (SELECT max(timestamp) FROM counted)
GROUP BY site, metric, window_start
