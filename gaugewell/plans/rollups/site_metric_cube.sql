SELECT metric, ['site_day', 'site', 'day', 'fleet'][grouping(place, stored_day) + 1] AS level,
       coalesce(place, '(all)') AS site, coalesce(stored_day, '(all)') AS day, count(*) AS value_count,
       count(DISTINCT device_id) AS device_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value
FROM (
    SELECT metric, device_id, value, coalesce(site, '(unknown)') AS place, day AS stored_day
    FROM good_readings LEFT JOIN device_roster USING (device_id)
)
GROUP BY metric, CUBE (place, stored_day)
