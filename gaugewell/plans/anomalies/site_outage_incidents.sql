WITH silences AS (
    SELECT site, device_id, lag(arrival_time) OVER (PARTITION BY device_id ORDER BY arrival_time) AS since,
           arrival_time AS until
    FROM sensor_readings JOIN device_roster USING (device_id) WHERE site IS NOT NULL
    QUALIFY until > since + INTERVAL 10 SECOND AND until <= since + INTERVAL 5 MINUTE
), openings AS (
    SELECT *, NOT EXISTS (
        FROM silences earlier WHERE earlier.site = s.site AND earlier.since < s.since AND earlier.until > s.since
    ) AS opens
    FROM silences s
)
SELECT site, incident_start, max(until) AS incident_end, count(DISTINCT device_id) AS device_count,
       count(*) AS silence_count
FROM (SELECT *, max(since) FILTER (opens) OVER (PARTITION BY site ORDER BY since) AS incident_start FROM openings)
GROUP BY ALL
HAVING device_count >= 2
