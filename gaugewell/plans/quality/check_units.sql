SELECT metric, r.unit, if(s.unit IS NULL, 'unknown_metric', 'wrong_unit') AS problem, s.unit AS expected_unit,
       count(*) AS row_count, count(DISTINCT device_id) AS device_count, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM sensor_readings_raw r LEFT JOIN metric_specs s USING (metric)
WHERE r.unit IS DISTINCT FROM s.unit
GROUP BY ALL
