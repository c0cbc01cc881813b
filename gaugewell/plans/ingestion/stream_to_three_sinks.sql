WITH counted AS (
    SELECT *, date_trunc('minute', timestamp) AS minute FROM judged_messages
    WHERE reason IS NULL AND arrival_time BETWEEN timestamp AND timestamp + INTERVAL 30 SECOND
)
SELECT 'raw' AS sink, strftime(timestamp, '%Y-%m-%d') AS bucket, count(*) AS row_count, count(*) AS message_count,
       max(value) FILTER (isfinite(value)) AS max_value
FROM judged_messages WHERE status = 'ok' GROUP BY bucket
UNION ALL
SELECT 'dead_letters', reason, count(*), count(*), max(value) FILTER (isfinite(value))
FROM judged_messages WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'minute_aggregates', strftime(minute, '%Y-%m-%d') AS bucket, count(DISTINCT (device_id, metric, minute)),
       count(*), max(value)
FROM counted WHERE minute + INTERVAL 90 SECOND <= (SELECT max(timestamp) FROM counted) GROUP BY bucket
