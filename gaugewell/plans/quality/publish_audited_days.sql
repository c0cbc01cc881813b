SELECT reading_id, device_id, metric, value, unit, event_time, day
FROM good_readings SEMI JOIN metric_specs USING (metric, unit)
WHERE day IN (SELECT day FROM sensor_readings_raw GROUP BY day HAVING 20 * (count(*) - count(value)) <= count(*))
