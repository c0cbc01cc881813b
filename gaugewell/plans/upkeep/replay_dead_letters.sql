WITH rejected AS (
    SELECT r.*,
           CASE WHEN lo IS NULL THEN 'unknown_metric' WHEN value NOT BETWEEN lo AND hi THEN 'out_of_range' END AS reason,
           translate(trim(r.metric, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name,
           name = 'TEMPERATURE' AND r.unit = 'fahrenheit' AS converted
    FROM sensor_readings r LEFT JOIN metric_specs s ON s.metric = r.metric
    WHERE reason IS NOT NULL
), repaired AS (
    SELECT partition_id, msg_offset, reading_id, device_id, name AS metric,
           if(converted AND isfinite(value), round((value - 32) * 5 / 9, 2), value) AS value,
           if(converted, 'celsius', unit) AS unit, timestamp, reason
    FROM rejected
)
SELECT r.*, CASE WHEN lo IS NULL THEN 'unknown_metric' WHEN value NOT BETWEEN lo AND hi THEN 'out_of_range'
                 ELSE 'recovered' END AS outcome
FROM repaired r LEFT JOIN metric_specs s ON s.metric = r.metric
