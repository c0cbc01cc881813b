WITH waits AS (
    SELECT partition_id, arrival_time, (
        SELECT min(commit_time) FROM offset_commits c
        WHERE consumer_group = 'lake-writer' AND c.topic = m.topic AND c.partition_id = m.partition_id
          AND committed_offset > msg_offset
    ) AS committed_at
    FROM sensor_messages m WHERE topic = 'sensor-readings'
)
SELECT partition_id, date_trunc('hour', arrival_time) AS hour_start, count(*) AS message_count,
       count(*) - count(seconds) AS pending_count, count(*) FILTER (seconds > 30) AS slow_count,
       avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM (
    SELECT *, if(committed_at < arrival_time, 0, epoch_us(committed_at) - epoch_us(arrival_time)) / 1e6 AS seconds
    FROM waits
)
GROUP BY ALL
