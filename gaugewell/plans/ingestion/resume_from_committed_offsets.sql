WITH positions AS (
    FROM offset_commits WHERE consumer_group = 'minute-rollup'
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY commit_time DESC, committed_offset DESC) = 1
)
SELECT partition_id, msg_offset, reading_id, device_id, metric, value, unit, timestamp
FROM decoded_messages LEFT JOIN positions USING (topic, partition_id)
WHERE topic = 'sensor-readings' AND status = 'ok' AND (committed_offset IS NULL OR msg_offset >= committed_offset)
