SELECT day, count(*) AS rows_before, count(*) FILTER (event_time >= retired_at) AS rows_deleted,
       rows_before - rows_deleted AS rows_after,
       count(DISTINCT device_id) FILTER (event_time >= retired_at) AS devices_affected
FROM sensor_readings_raw LEFT JOIN device_roster USING (device_id)
GROUP BY day
