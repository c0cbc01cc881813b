SELECT *, greatest(0, end_offset - committed_offset) AS lag
FROM (
    SELECT c.*, (
        SELECT max(msg_offset) + 1 FROM sensor_messages m
        WHERE m.topic = c.topic AND m.partition_id = c.partition_id AND arrival_time <= commit_time
    ) AS end_offset
    FROM (
        SELECT consumer_group, topic, partition_id, commit_time, max(committed_offset) AS committed_offset
        FROM offset_commits GROUP BY ALL
    ) c
)
