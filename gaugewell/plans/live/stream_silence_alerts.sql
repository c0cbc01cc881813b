WITH pauses AS (
    SELECT device_id, metric, arrival_time AS last_seen,
           lead(arrival_time) OVER (PARTITION BY device_id, metric ORDER BY arrival_time) AS next_seen
    FROM (SELECT DISTINCT device_id, metric, arrival_time FROM sensor_readings)
    QUALIFY coalesce(next_seen, max(arrival_time) OVER ()) > last_seen + INTERVAL 10 SECOND
)
SELECT device_id, metric, last_seen, 'silent' AS alert, last_seen + INTERVAL 10 SECOND AS alert_time FROM pauses
UNION ALL
SELECT device_id, metric, last_seen, 'recovered', next_seen FROM pauses WHERE next_seen IS NOT NULL
