SELECT device_id, metric, count(value) AS value_count, count(*) FILTER (value < lo) AS below_count,
       count(*) FILTER (value > hi AND NOT isnan(value)) AS above_count, count(*) FILTER (isnan(value)) AS nan_count,
       (below_count + above_count + nan_count) / nullif(value_count, 0) AS violation_rate,
       coalesce(violation_rate = 0, false) AS passed
FROM sensor_readings_raw JOIN metric_specs USING (metric)
GROUP BY device_id, metric
