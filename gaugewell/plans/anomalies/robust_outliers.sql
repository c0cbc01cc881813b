WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY device_id, metric, day) AS median_value
    FROM (SELECT DISTINCT reading_id, device_id, metric, day, value FROM sensor_readings_raw WHERE isfinite(value))
)
SELECT *, median(abs(value - median_value)) OVER series_day AS mad, 0.6745 * (value - median_value) / mad AS score
FROM centred
WINDOW series_day AS (PARTITION BY device_id, metric, day)
QUALIFY count(*) OVER series_day >= 10 AND mad >= 0.001 AND abs(score) > 3.5
