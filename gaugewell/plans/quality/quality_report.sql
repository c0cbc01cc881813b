WITH counts AS (
    SELECT metric, count(reading_id) AS total, count(value) AS filled, count(DISTINCT reading_id) AS ids,
           count(*) FILTER (value NOT BETWEEN lo AND hi) AS outside
    FROM metric_specs LEFT JOIN sensor_readings_raw USING (metric) GROUP BY metric
), ages AS (
    SELECT metric, (epoch_us(TIMESTAMP '2024-03-06 12:00:30') - epoch_us(max(event_time))) / 1e6 AS seconds
    FROM sensor_readings_raw WHERE event_time <= TIMESTAMP '2024-03-06 12:00:30' GROUP BY metric, device_id
), pauses AS (
    SELECT metric, (t - lag(t) OVER (PARTITION BY metric, device_id ORDER BY t)) / 1e6 AS seconds
    FROM (SELECT DISTINCT metric, device_id, epoch_us(event_time) AS t FROM sensor_readings_raw)
), checks(check_name, subject, row_count, failed_count, observed, threshold) AS (
    SELECT 'null_rate', metric, total, total - filled, (total - filled) / nullif(total, 0), 0.05::DOUBLE FROM counts
    UNION ALL
    SELECT 'range', metric, filled, outside, outside / nullif(filled, 0), 0 FROM counts
    UNION ALL
    SELECT 'duplicate_keys', metric, total, total - ids, (total - ids) / nullif(total, 0), 0 FROM counts
    UNION ALL
    SELECT 'freshness', metric, count(seconds), count(*) FILTER (seconds > 10), max(seconds), 10
    FROM metric_specs LEFT JOIN ages USING (metric) GROUP BY metric
    UNION ALL
    SELECT 'gaps', metric, count(seconds), count(*) FILTER (seconds > 10), max(seconds), 10
    FROM metric_specs LEFT JOIN pauses USING (metric) GROUP BY metric
)
SELECT *, coalesce(observed <= threshold, false) AS passed FROM checks
