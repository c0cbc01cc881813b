WITH RECURSIVE means AS (
    SELECT site, device_id, time_bucket(INTERVAL 10 SECOND, event_time) AS start, avg(value) AS mean
    FROM good_readings JOIN device_roster USING (device_id) WHERE metric = 'TEMPERATURE' GROUP BY ALL
), links AS MATERIALIZED (
    SELECT site, a.device_id, b.device_id AS partner
    FROM means a JOIN means b USING (site, start) WHERE a.device_id <> b.device_id GROUP BY ALL
    HAVING count(*) >= 5 AND least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 0.000001
       AND corr(a.mean, b.mean) >= 0.9
), reach AS (
    SELECT device_id, device_id AS reached FROM links
    UNION
    SELECT reach.device_id, partner FROM reach JOIN links ON links.device_id = reached
)
SELECT device_id, site, min(reached) AS group_id, count(*) AS group_size, link_count
FROM reach JOIN (SELECT device_id, site, count(*) AS link_count FROM links GROUP BY ALL) USING (device_id)
GROUP BY ALL
