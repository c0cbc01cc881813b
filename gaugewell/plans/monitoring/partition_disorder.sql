SELECT partition_id, count(*) AS row_count, count(*) FILTER (behind > 0) AS out_of_order_count,
       count(*) FILTER (behind > 30) AS beyond_allowed_count, greatest(max(behind), 0) AS max_disorder_seconds
FROM (
    SELECT partition_id,
           (max(epoch_us(timestamp)) FILTER (timestamp <= arrival_time) OVER earlier - epoch_us(timestamp)) / 1e6
               AS behind
    FROM sensor_readings
    WINDOW earlier AS (PARTITION BY partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY partition_id
