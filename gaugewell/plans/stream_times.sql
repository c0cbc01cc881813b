-- Each delivery with the end of its minute and the newest trustworthy timestamp that arrived before it.
SELECT *, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
       max(if(timestamp <= arrival_time, timestamp, NULL))
           OVER (ORDER BY epoch_us(arrival_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
FROM sensor_readings
