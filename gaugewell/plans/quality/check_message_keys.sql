SELECT device_id, count(*) AS message_count, count(*) - count(msg_key) AS missing_keys,
       count(*) FILTER (msg_key <> encode(device_id)) AS wrong_keys, count(DISTINCT partition_id) AS partition_count,
       missing_keys = 0 AND wrong_keys = 0 AND partition_count = 1 AS passed
FROM decoded_messages
WHERE topic = 'sensor-readings' AND status = 'ok'
GROUP BY device_id
