WITH steps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY device_id, metric ORDER BY event_time)
               AS step,
           (step + 1000000) // 2000000 AS cycles
    FROM (SELECT DISTINCT device_id, metric, event_time FROM sensor_readings_raw)
)
SELECT strftime(event_time, '%Y-%m-%d') AS day, device_id, metric, count(*) AS step_count,
       sum(greatest(cycles - 1, 0))::BIGINT AS missed_count, count(*) FILTER (cycles = 0) AS early_count,
       avg(step) / 1e6 AS avg_step_seconds, count(*) FILTER (cycles <> 1) / count(*) AS irregular_rate,
       irregular_rate <= 0.05 AS passed
FROM steps
WHERE step <= 10000000
GROUP BY day, device_id, metric
