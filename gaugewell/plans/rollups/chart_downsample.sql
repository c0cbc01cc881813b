SELECT reading_id, device_id, metric, event_time, value,
       row_number() OVER (in_minute ORDER BY event_time, reading_id) = 1 AS is_first,
       row_number() OVER (in_minute ORDER BY event_time DESC, reading_id DESC) = 1 AS is_last,
       row_number() OVER (in_minute ORDER BY value, event_time, reading_id) = 1 AS is_min,
       row_number() OVER (in_minute ORDER BY value DESC, event_time, reading_id) = 1 AS is_max
FROM good_readings
WINDOW in_minute AS (PARTITION BY device_id, metric, date_trunc('minute', event_time))
QUALIFY is_first OR is_last OR is_min OR is_max
