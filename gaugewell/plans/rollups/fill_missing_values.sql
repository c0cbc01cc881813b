WITH known AS (
    SELECT DISTINCT reading_id, device_id, metric, event_time, if(value BETWEEN lo AND hi, value, NULL) AS own
    FROM sensor_readings_raw JOIN metric_specs USING (metric)
)
SELECT k.reading_id, k.device_id, k.metric, k.event_time,
       coalesce(own, last(g.value ORDER BY g.event_time, g.reading_id)) AS clean_value,
       CASE WHEN own IS NOT NULL THEN 'measured' WHEN clean_value IS NULL THEN 'missing' ELSE 'carried' END AS origin
FROM known k LEFT JOIN good_readings g
    ON g.device_id = k.device_id AND g.metric = k.metric
   AND g.event_time BETWEEN k.event_time - INTERVAL 10 SECOND AND k.event_time
GROUP BY k.reading_id, k.device_id, k.metric, k.event_time, own
