SELECT device_id, metric, date_trunc('hour', event_time) AS hour_start,
       if(hour_start < TIMESTAMP '2024-03-04', 'summary', 'raw') AS tier, if(tier = 'raw', count(*), 1) AS stored_rows,
       count(*) AS reading_count, count(good) AS value_count, min(good) AS min_value, max(good) AS max_value,
       avg(good) AS avg_value
FROM (
    SELECT *, if(value BETWEEN lo AND hi, value, NULL) AS good
    FROM sensor_readings_raw LEFT JOIN metric_specs USING (metric)
)
GROUP BY device_id, metric, hour_start
