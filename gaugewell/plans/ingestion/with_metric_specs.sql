SELECT partition_id, msg_offset, reading_id, device_id, metric, value, r.unit, timestamp, s.unit AS expected_unit,
       lo, hi, value BETWEEN lo AND hi AS in_range
FROM sensor_readings r LEFT JOIN metric_specs s USING (metric)
