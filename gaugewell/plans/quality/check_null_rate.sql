SELECT day, device_id, metric, count(*) AS row_count, count(*) - count(value) AS null_count,
       null_count / row_count AS null_rate, 20 * null_count <= row_count AS passed
FROM sensor_readings_raw
GROUP BY day, device_id, metric
