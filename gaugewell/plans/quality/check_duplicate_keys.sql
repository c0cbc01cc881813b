SELECT reading_id, device_id, metric, day, count(*) AS copies, count(*) - 1 AS surplus
FROM sensor_readings_raw
GROUP BY ALL
HAVING copies > 1
