SELECT delay_seconds, count(window_end) AS dropped_rows,
       count(window_end) / nullif((SELECT count(*) FROM sensor_readings), 0) AS dropped_rate,
       count(DISTINCT (device_id, metric, window_end)) FILTER (window_end IS NOT NULL) AS affected_windows
FROM (SELECT unnest([0, 5, 30, 60, 300, 1800, 7200]) AS delay_seconds)
LEFT JOIN stream_times ON epoch_us(stream_time) - epoch_us(window_end) >= delay_seconds * 1000000::BIGINT
GROUP BY delay_seconds
