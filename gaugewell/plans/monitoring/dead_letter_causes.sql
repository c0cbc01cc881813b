SELECT reason, coalesce(metric, status) AS cause, count(*) AS message_count, count(DISTINCT msg_key) AS key_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes, min(arrival_time) AS first_arrival,
       max(arrival_time) AS last_arrival
FROM judged_messages
WHERE reason IS NOT NULL
GROUP BY ALL
