SELECT reading_id, device_id, metric, value, unit, event_time, strftime(event_time, '%Y-%m-%d') AS day, fault
FROM faulty_readings
