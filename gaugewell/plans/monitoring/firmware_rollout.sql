SELECT strftime(arrival_time, '%Y-%m-%d') AS day, schema_id, firmware, count(DISTINCT device_id) AS device_count,
       count(*) AS message_count, 1 - count(value) / count(*) AS null_rate, count(reason) / count(*) AS reject_rate
FROM judged_messages
WHERE status = 'ok'
GROUP BY ALL
