SELECT row_number() OVER (ORDER BY commit_time) AS commit_number, *,
       (sum(added_rows) OVER (ORDER BY commit_time))::BIGINT AS total_rows
FROM (
    SELECT time_bucket(INTERVAL 30 SECOND, arrival_time) + INTERVAL 30 SECOND AS commit_time, count(*) AS added_rows,
           count(DISTINCT timestamp::DATE) AS days_touched,
           count(*) FILTER (timestamp::DATE < arrival_time::DATE) AS backfilled_rows
    FROM sensor_readings GROUP BY commit_time
)
