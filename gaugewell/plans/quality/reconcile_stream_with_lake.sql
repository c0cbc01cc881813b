WITH delivered AS (
    SELECT reading_id, min(arrival_time) AS first_arrival, count(*) AS stream_copies
    FROM sensor_readings WHERE arrival_time < TIMESTAMP '2024-03-06 12:00:30' GROUP BY reading_id
)
SELECT reading_id, first_arrival, stream_copies, count(day) AS lake_copies,
       CASE WHEN lake_copies = 0 THEN 'missing' WHEN lake_copies < stream_copies THEN 'short'
            ELSE 'surplus' END AS status
FROM delivered LEFT JOIN sensor_readings_raw USING (reading_id)
GROUP BY reading_id, first_arrival, stream_copies
HAVING lake_copies <> stream_copies
