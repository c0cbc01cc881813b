WITH wakes AS (
    SELECT device_id, t, t - lag(t) OVER (PARTITION BY device_id ORDER BY t) > 10000000 AS woke
    FROM (SELECT DISTINCT device_id, epoch_us(event_time) AS t FROM sensor_readings_raw)
), stretches AS (
    SELECT device_id, min(t) AS since, max(t) + 10000000 AS until
    FROM (SELECT *, count(*) FILTER (woke) OVER (PARTITION BY device_id ORDER BY t) AS stretch FROM wakes)
    GROUP BY device_id, stretch
), pieces AS (
    SELECT *, least(until, midnight + 86400000000) - greatest(since, midnight) AS online
    FROM (SELECT *, unnest(range(epoch_us(make_timestamp(since)::DATE), until, 86400000000)) AS midnight FROM stretches)
)
SELECT device_id, strftime(make_timestamp(midnight), '%Y-%m-%d') AS day, count(*) AS stretch_count,
       sum(online) / 1e6 AS online_seconds, max(online) / 1e6 AS longest_seconds, sum(online) / 864e8 AS availability
FROM pieces
GROUP BY ALL
