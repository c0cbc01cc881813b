WITH rewinds AS (
    SELECT *, lag(commit_time) OVER commits AS previous_time, lag(committed_offset) OVER commits AS previous_offset
    FROM (
        SELECT consumer_group, topic, partition_id, commit_time, max(committed_offset) AS committed_offset
        FROM offset_commits GROUP BY ALL
    )
    WINDOW commits AS (PARTITION BY consumer_group, topic, partition_id ORDER BY commit_time)
    QUALIFY committed_offset < previous_offset
)
SELECT *, (
    SELECT count(*) FROM sensor_messages m
    WHERE m.topic = r.topic AND m.partition_id = r.partition_id
      AND msg_offset >= committed_offset AND msg_offset < previous_offset
) AS replayed_messages
FROM rewinds r
