-- The query also returns decode_error, a free description of what is wrong with a malformed payload.
SELECT topic, partition_id, msg_offset, reason, payload, reading_id, device_id, metric, value, unit, timestamp
FROM judged_messages
WHERE reason IS NOT NULL
