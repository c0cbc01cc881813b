SELECT partition_id, msg_offset, try(decode(msg_key)) AS key_text, reading_id, device_id, metric, value, unit, timestamp
FROM decoded_messages
WHERE topic = 'sensor-readings' AND status = 'ok'
ORDER BY partition_id, msg_offset
LIMIT 20
