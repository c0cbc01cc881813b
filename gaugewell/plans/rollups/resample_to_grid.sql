SELECT device_id, metric, event_time AS grid_time, value, false AS interpolated FROM series_points WHERE t % 2000000 = 0
UNION ALL
SELECT device_id, metric, make_timestamp(grid), value + (next_value - value) * (grid - t) / (next_t - t), true
FROM (
    SELECT *, unnest(range(epoch_us(time_bucket(INTERVAL 2 SECOND, event_time)) + 2000000, next_t, 2000000)) AS grid
    FROM series_points WHERE next_t - t <= 10000000
)
