WITH top_keys AS (
    FROM (
        SELECT topic, partition_id, msg_key AS top_key, count(*) AS messages
        FROM sensor_messages WHERE msg_key IS NOT NULL GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY messages DESC, top_key) = 1
)
SELECT topic, partition_id, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS end_offset, end_offset - first_offset - message_count AS missing_offsets,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       max(coalesce(octet_length(payload), 0)) AS max_payload_bytes, count(*) - count(msg_key) AS null_keys,
       count(DISTINCT msg_key) AS distinct_keys, top_key, coalesce(messages, 0) AS top_key_count
FROM sensor_messages LEFT JOIN top_keys USING (topic, partition_id)
GROUP BY topic, partition_id, top_key, messages
