SELECT site, device_id, metric, hour_start, device_avg, median(device_avg) OVER peers AS site_median,
       count(*) OVER peers AS peer_count, abs(device_avg - site_median) > (hi - lo) / 10 + 0.000001 AS suspect
FROM (
    SELECT site, device_id, metric, lo, hi, date_trunc('hour', event_time) AS hour_start, avg(value) AS device_avg
    FROM good_readings JOIN device_roster USING (device_id)
    WHERE site IS NOT NULL AND metric IN ('TEMPERATURE', 'HUMIDITY') GROUP BY ALL
)
WINDOW peers AS (PARTITION BY site, metric, hour_start)
QUALIFY peer_count >= 3
