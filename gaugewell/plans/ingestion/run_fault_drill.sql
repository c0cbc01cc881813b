WITH sent AS (
    SELECT *, date_trunc('millisecond', event_time) AS timestamp, date_trunc('minute', event_time) AS minute,
           year(event_time) >= 1970 AS landed, landed AND coalesce(value BETWEEN lo AND hi, true) AS accepted,
           accepted AND fault IS DISTINCT FROM 'late_event' AS counted
    FROM (SELECT *, true AS original FROM faulty_readings UNION ALL SELECT *, false FROM faulty_readings WHERE sent_twice)
    JOIN metric_specs USING (metric)
), closed AS (
    SELECT *, counted AND minute + INTERVAL 90 SECOND <= max(timestamp) FILTER (counted) OVER () AS aggregated FROM sent
)
SELECT strftime(timestamp, '%Y-%m-%d') AS day, metric, count(*) AS sent_messages,
       count(*) FILTER (original AND fault = 'null_value') AS injected_nulls,
       count(*) FILTER (original AND fault = 'out_of_range_spike') AS injected_spikes,
       count(*) FILTER (original AND fault = 'late_event') AS injected_late,
       count(*) FILTER (NOT original) AS injected_duplicates,
       count(*) FILTER (landed) AS raw_rows, count(*) FILTER (landed AND value IS NULL) AS null_rows,
       count(*) FILTER (landed AND NOT original) AS surplus_rows, count(*) FILTER (NOT accepted) AS dead_letters,
       count(DISTINCT (device_id, minute)) FILTER (aggregated) AS window_count,
       count(*) FILTER (aggregated) AS aggregated_messages
FROM closed GROUP BY day, metric
