WITH pooled AS (
    SELECT metric, event_time::DATE AS date, value, true AS is_current FROM good_readings
    UNION ALL
    SELECT metric, event_time::DATE + 1, value, false FROM good_readings
), shares AS (
    SELECT *, count(*) FILTER (is_current) OVER up_to / count(*) FILTER (is_current) OVER both_days
              - count(*) FILTER (NOT is_current) OVER up_to / count(*) FILTER (NOT is_current) OVER both_days AS apart
    FROM pooled
    WINDOW both_days AS (PARTITION BY metric, date), up_to AS (PARTITION BY metric, date ORDER BY value)
)
SELECT metric, date::VARCHAR AS day, count(*) FILTER (is_current) AS value_count,
       count(*) FILTER (NOT is_current) AS previous_count, avg(value) FILTER (is_current) AS avg_value,
       avg(value) FILTER (NOT is_current) AS previous_avg, max(abs(apart)) AS ks_distance
FROM shares
GROUP BY metric, date
HAVING value_count > 0 AND previous_count > 0
