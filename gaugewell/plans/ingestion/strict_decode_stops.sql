SELECT topic, partition_id, stop_offset,
       count(*) FILTER (stop_offset IS NULL OR msg_offset < stop_offset) AS readable_count,
       count(*) FILTER (msg_offset >= stop_offset) AS blocked_count, count(*) FILTER (status <> 'ok') AS bad_count
FROM (
    SELECT *, min(msg_offset) FILTER (status <> 'ok') OVER (PARTITION BY topic, partition_id) AS stop_offset
    FROM decoded_messages
)
GROUP BY ALL
