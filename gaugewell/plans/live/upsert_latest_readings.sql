SELECT device_id, metric, reading_id, value, r.unit, timestamp, arrival_time
FROM sensor_readings r JOIN metric_specs USING (metric)
WHERE value BETWEEN lo AND hi AND timestamp <= arrival_time + INTERVAL 30 SECOND
QUALIFY row_number() OVER (
    PARTITION BY device_id, metric ORDER BY timestamp DESC, arrival_time DESC, partition_id DESC, msg_offset DESC
) = 1
