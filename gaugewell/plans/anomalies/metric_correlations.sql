WITH means AS (
    SELECT device_id, metric, time_bucket(INTERVAL 10 SECOND, event_time) AS start, avg(value) AS mean
    FROM good_readings GROUP BY ALL
)
SELECT device_id, a.metric AS metric_a, b.metric AS metric_b, count(*) AS window_count,
       CASE WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 0.000001
            THEN round(corr(a.mean, b.mean), 9) END AS correlation
FROM means a JOIN means b USING (device_id, start)
WHERE a.metric < b.metric
GROUP BY ALL
HAVING window_count >= 10
