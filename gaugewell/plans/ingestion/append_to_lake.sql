SELECT reading_id, device_id, metric, value, unit, timestamp AS event_time, strftime(timestamp, '%Y-%m-%d') AS day
FROM sensor_readings
