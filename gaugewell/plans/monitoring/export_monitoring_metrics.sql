WITH positions AS (
    FROM offset_commits WHERE consumer_group = 'lake-writer'
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY commit_time DESC, committed_offset DESC) = 1
), days AS (
    SELECT day, 20 * (count(*) - count(value)) <= count(*) AS null_rate_passed,
           coalesce(bool_and(value BETWEEN lo AND hi), false) AS range_passed,
           count(*) = count(DISTINCT reading_id) AS duplicate_keys_passed
    FROM sensor_readings_raw LEFT JOIN metric_specs USING (metric) GROUP BY day
)
SELECT 'consumer_lag' AS gauge, partition_id::VARCHAR AS subject,
       greatest(0, max(msg_offset) + 1 - coalesce(max(committed_offset), min(msg_offset))) AS gauge_value
FROM sensor_messages LEFT JOIN positions USING (topic, partition_id)
WHERE topic = 'sensor-readings' GROUP BY partition_id
UNION ALL
SELECT gauge, day, passed::BIGINT
FROM days UNPIVOT (passed FOR gauge IN (null_rate_passed, range_passed, duplicate_keys_passed))
