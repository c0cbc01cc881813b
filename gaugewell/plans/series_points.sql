-- One point per series and time, with the point after it. Times t and next_t are epoch microseconds.
SELECT device_id, metric, event_time, epoch_us(event_time) AS t, avg(value) AS value,
       lead(epoch_us(event_time)) OVER series AS next_t, lead(avg(value)) OVER series AS next_value
FROM good_readings
GROUP BY device_id, metric, event_time
WINDOW series AS (PARTITION BY device_id, metric ORDER BY event_time)
