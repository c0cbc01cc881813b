WITH known AS (
    SELECT reading_id, min(fault) AS known_fault FROM fault_labels GROUP BY reading_id HAVING count(DISTINCT fault) = 1
), judged AS (
    SELECT reading_id,
           CASE WHEN value IS NULL THEN 'null_value' WHEN value NOT BETWEEN lo AND hi THEN 'out_of_range_spike'
                WHEN arrival_time > timestamp + INTERVAL 30 SECOND THEN 'late_event' ELSE 'normal' END AS rule_verdict
    FROM sensor_readings LEFT JOIN metric_specs USING (metric)
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time, partition_id, msg_offset) = 1
)
SELECT known_fault, rule_verdict, count(*) AS reading_count,
       count(*) / sum(count(*)) OVER (PARTITION BY known_fault) AS share
FROM judged JOIN known USING (reading_id)
GROUP BY known_fault, rule_verdict
