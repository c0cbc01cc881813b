WITH windows AS (
    SELECT device_id, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
           avg(value) FILTER (metric = 'TEMPERATURE') AS temperature,
           avg(value) FILTER (metric = 'HUMIDITY') AS humidity
    FROM good_readings GROUP BY ALL HAVING temperature IS NOT NULL
), lines AS (
    SELECT device_id, regr_intercept(humidity, temperature) AS a, regr_slope(humidity, temperature) AS b,
           count(*) AS training_windows
    FROM windows WHERE window_start < TIMESTAMP '2024-03-05' AND humidity IS NOT NULL GROUP BY device_id
    HAVING training_windows >= 10 AND max(temperature) - min(temperature) >= 0.000001
)
SELECT device_id, window_start, temperature, humidity, a + b * temperature AS estimated_humidity, training_windows
FROM windows JOIN lines USING (device_id)
WHERE window_start >= TIMESTAMP '2024-03-05'
