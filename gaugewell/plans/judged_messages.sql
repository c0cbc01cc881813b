-- The readings topic, with the reason why each message is rejected; null if it is accepted.
SELECT m.*,
       CASE WHEN status <> 'ok' THEN 'malformed' WHEN lo IS NULL THEN 'unknown_metric'
            WHEN value NOT BETWEEN lo AND hi THEN 'out_of_range' END AS reason
FROM decoded_messages m LEFT JOIN metric_specs s ON s.metric = m.metric
WHERE topic = 'sensor-readings'
