SELECT grain, device_id, metric, date_trunc(grain, event_time) AS period_start, count(*) AS value_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value, stddev_samp(value) AS stddev_value,
       first(value ORDER BY event_time, reading_id) AS open_value,
       last(value ORDER BY event_time, reading_id) AS close_value
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM good_readings)
GROUP BY ALL
