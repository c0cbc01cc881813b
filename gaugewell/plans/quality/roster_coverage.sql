WITH senders AS (
    SELECT device_id, count(DISTINCT reading_id) AS readings, count(DISTINCT s.metric) AS metrics,
           max(event_time) AS last_event_time
    FROM sensor_readings_raw r LEFT JOIN metric_specs s ON s.metric = r.metric GROUP BY device_id
)
SELECT coalesce(d.device_id, s.device_id) AS device_id, site,
       CASE WHEN d.device_id IS NULL THEN 'unregistered'
            WHEN last_event_time >= retired_at THEN 'sending_after_retirement'
            WHEN retired_at IS NOT NULL THEN 'retired'
            WHEN readings IS NULL THEN 'never_reported'
            WHEN metrics < (SELECT count(*) FROM metric_specs) THEN 'missing_metrics' ELSE 'ok' END AS status,
       coalesce(readings, 0) AS reading_count, coalesce(metrics, 0) AS metric_count, last_event_time
FROM device_roster d FULL JOIN senders s ON s.device_id = d.device_id
