SELECT reading_id, device_id, metric, value, unit, timestamp
FROM sensor_readings
WHERE arrival_time BETWEEN timestamp - INTERVAL 2 HOUR AND timestamp + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY reading_id, timestamp ORDER BY arrival_time, partition_id, msg_offset) = 1
