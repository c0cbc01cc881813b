SELECT device_id, date_trunc('minute', event_time) AS window_start,
       avg(value) FILTER (metric = 'TEMPERATURE') AS temperature, avg(value) FILTER (metric = 'HUMIDITY') AS humidity,
       avg(value) FILTER (metric = 'VIBRATION') AS vibration, avg(value) FILTER (metric = 'BATTERY') AS battery,
       count(*) AS value_count
FROM good_readings
WHERE metric IN ('TEMPERATURE', 'HUMIDITY', 'VIBRATION', 'BATTERY')
GROUP BY ALL
