SELECT date_trunc('minute', arrival_time) AS window_start, count(*) AS message_count,
       count(*) FILTER (reason = 'malformed') AS malformed_count,
       count(*) FILTER (reason = 'unknown_metric') AS unknown_metric_count,
       count(*) FILTER (reason = 'out_of_range') AS out_of_range_count,
       count(*) FILTER (reason IS NULL) AS accepted_count,
       count(*) FILTER (reason IS NULL AND value IS NULL) AS null_count,
       count(*) FILTER (reason IS NULL AND arrival_time > timestamp + INTERVAL 30 SECOND) AS late_count,
       count(reason) / count(*) AS reject_rate
FROM judged_messages
GROUP BY window_start
