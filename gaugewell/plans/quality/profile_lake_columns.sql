WITH texts AS (
    SELECT day, unnest(['reading_id', 'device_id', 'metric', 'unit']) AS column_name,
           unnest([reading_id, device_id, metric, unit]) AS text
    FROM sensor_readings_raw
)
SELECT day, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, count(*) FILTER (text = '') AS empty_count,
       min(length(text))::INTEGER AS min_length, max(length(text))::INTEGER AS max_length
FROM texts GROUP BY ALL
UNION ALL
SELECT day, 'value', count(*), count(*) - count(value), count(DISTINCT value), NULL, NULL, NULL
FROM sensor_readings_raw GROUP BY day
UNION ALL
SELECT day, 'event_time', count(*), count(*) - count(event_time), count(DISTINCT event_time), NULL, NULL, NULL
FROM sensor_readings_raw GROUP BY day
