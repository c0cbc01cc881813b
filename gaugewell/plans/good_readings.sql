-- Each in-range reading of the lake once.
SELECT DISTINCT r.*, lo, hi
FROM sensor_readings_raw r JOIN metric_specs s ON s.metric = r.metric
WHERE value BETWEEN lo AND hi
