SELECT device_id, count(*) AS row_count, list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew_seconds,
       count(*) FILTER (skew > 0) AS ahead_count, count(*) FILTER (skew < -30) AS late_count,
       CASE WHEN median_skew_seconds > 0 THEN 'fast' WHEN median_skew_seconds < -30 THEN 'slow' ELSE 'ok' END AS verdict
FROM (SELECT device_id, (epoch_us(timestamp) - epoch_us(arrival_time)) / 1e6 AS skew FROM sensor_readings)
GROUP BY device_id
