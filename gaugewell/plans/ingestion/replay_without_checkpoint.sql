SELECT reading_id, device_id, metric, value, unit, event_time, day FROM sensor_readings_raw
UNION ALL
SELECT reading_id, device_id, metric, value, unit, timestamp, strftime(timestamp, '%Y-%m-%d')
FROM sensor_readings ANTI JOIN sensor_readings_raw USING (reading_id)
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time, partition_id, msg_offset) = 1
