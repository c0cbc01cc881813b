WITH pieces AS (
    SELECT *, unnest(range(epoch_us(date_trunc('hour', event_time)), until, 3600000000)) AS hour
    FROM (SELECT *, least(next_t, t + 10000000) AS until FROM series_points)
)
SELECT device_id, metric, make_timestamp(hour) AS hour_start, sum(held) / 1e6 AS covered_seconds,
       sum(value * held) / sum(held) AS weighted_avg
FROM (SELECT *, least(until, hour + 3600000000) - greatest(t, hour) AS held FROM pieces)
GROUP BY ALL
