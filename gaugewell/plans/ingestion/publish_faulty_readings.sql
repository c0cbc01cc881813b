SELECT device_id AS key_text, reading_id, device_id, metric, value, unit,
       date_trunc('millisecond', event_time) AS timestamp
FROM (FROM faulty_readings UNION ALL FROM faulty_readings WHERE sent_twice)
