WITH nearest AS (
    SELECT t.reading_id, t.device_id, t.event_time, t.value AS temperature, o.metric, o.value
    FROM good_readings t JOIN good_readings o
        ON o.device_id = t.device_id
       AND o.event_time BETWEEN t.event_time - INTERVAL 2 SECOND AND t.event_time + INTERVAL 2 SECOND
    WHERE t.metric = 'TEMPERATURE'
    QUALIFY row_number() OVER (
        PARTITION BY t.reading_id, o.metric
        ORDER BY abs(epoch_us(o.event_time) - epoch_us(t.event_time)), o.event_time, o.reading_id
    ) = 1
)
SELECT reading_id, device_id, event_time, temperature, max(value) FILTER (metric = 'HUMIDITY') AS humidity,
       max(value) FILTER (metric = 'VIBRATION') AS vibration, max(value) FILTER (metric = 'BATTERY') AS battery
FROM nearest
GROUP BY ALL
