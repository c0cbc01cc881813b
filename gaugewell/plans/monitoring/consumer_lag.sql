WITH bounds AS (
    SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
    FROM sensor_messages GROUP BY ALL
), positions AS (
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, partition_id ORDER BY commit_time DESC, committed_offset DESC
    ) = 1
), followed AS (
    SELECT consumer_group, topic, partition_id FROM positions
    UNION
    SELECT consumer_group, topic, bounds.partition_id FROM positions JOIN bounds USING (topic)
)
SELECT consumer_group, topic, partition_id, end_offset, committed_offset,
       greatest(0, end_offset - coalesce(committed_offset, first_offset)) AS lag
FROM followed
LEFT JOIN bounds USING (topic, partition_id)
LEFT JOIN positions USING (consumer_group, topic, partition_id)
