SELECT partition_id, msg_offset, reading_id, device_id, metric, timestamp, arrival_time,
       (epoch_us(arrival_time) - epoch_us(timestamp)) / 1e6 AS delay_seconds,
       timestamp::DATE < arrival_time::DATE AS earlier_day
FROM sensor_readings
WHERE arrival_time > timestamp + INTERVAL 30 SECOND
