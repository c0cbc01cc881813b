WITH redeliveries AS (
    SELECT (epoch_us(arrival_time) - first(epoch_us(arrival_time)) OVER deliveries) / 1e6 AS wait
    FROM sensor_readings
    WINDOW deliveries AS (PARTITION BY reading_id ORDER BY arrival_time, partition_id, msg_offset)
    QUALIFY row_number() OVER deliveries > 1
)
SELECT horizon_seconds, count(*) FILTER (wait <= horizon_seconds) AS caught_rows,
       count(*) FILTER (wait > horizon_seconds) AS missed_rows, caught_rows / nullif(count(wait), 0) AS caught_rate
FROM unnest([1, 30, 600, 3600, 7200, 21600, 86400]) horizons(horizon_seconds) LEFT JOIN redeliveries ON true
GROUP BY horizon_seconds
