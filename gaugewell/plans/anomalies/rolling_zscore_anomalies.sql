SELECT reading_id, device_id, metric, event_time, value, count(*) OVER baseline AS baseline_count,
       avg(value) OVER baseline AS baseline_avg, (value - baseline_avg) / stddev_samp(value) OVER baseline AS z_score
FROM good_readings
WINDOW baseline AS (
    PARTITION BY device_id, metric ORDER BY epoch_us(event_time) RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_count >= 10 AND min(value) OVER baseline < max(value) OVER baseline AND abs(z_score) > 4
