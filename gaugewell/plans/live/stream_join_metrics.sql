WITH kept AS (
    FROM sensor_readings JOIN metric_specs USING (metric)
    WHERE arrival_time BETWEEN timestamp AND timestamp + INTERVAL 30 SECOND
)
SELECT s.partition_id, s.msg_offset, s.reading_id, s.device_id, s.timestamp, s.value AS vibration,
       count(t.value) AS match_count, min(t.value) AS min_temperature, max(t.value) AS max_temperature
FROM (FROM kept WHERE metric = 'VIBRATION' AND isfinite(value) AND value > hi) s
LEFT JOIN (FROM kept WHERE metric = 'TEMPERATURE' AND value BETWEEN lo AND hi) t
    ON t.device_id = s.device_id AND t.timestamp BETWEEN s.timestamp AND s.timestamp + INTERVAL 30 SECOND
GROUP BY ALL
