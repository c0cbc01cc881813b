SELECT topic, partition_id, msg_offset, schema_id, status, reading_id, device_id, metric, value, unit, timestamp
FROM decoded_messages
