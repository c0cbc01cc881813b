WITH devices AS (
    SELECT day, device_id, count(*) AS row_count, count(DISTINCT reading_id) FILTER (value IS NULL) AS null_count,
           count(DISTINCT reading_id) FILTER (value NOT BETWEEN lo AND hi) AS out_of_range_count,
           count(*) - count(DISTINCT reading_id) AS surplus_count,
           null_count + out_of_range_count + surplus_count AS fault_count
    FROM sensor_readings_raw LEFT JOIN metric_specs USING (metric) GROUP BY day, device_id
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY fault_count DESC, device_id))::INTEGER AS place,
       * EXCLUDE (day), fault_count / row_count AS fault_rate
FROM devices WHERE fault_count > 0
QUALIFY place <= 10
