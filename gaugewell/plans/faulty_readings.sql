-- The good readings after fault injection with seed 42, and whether each is sent twice.
SELECT reading_id, device_id, metric, unit, fault, u[4] < 0.01 AS sent_twice,
       CASE fault WHEN 'null_value' THEN NULL WHEN 'out_of_range_spike' THEN round(hi * (3 + 5 * u[2]), 2)
            ELSE value END AS value,
       event_time - to_minutes(if(fault = 'late_event', 5 + floor(26 * u[3]), 0)::BIGINT) AS event_time
FROM (
    SELECT *, CASE WHEN u[1] < 0.02 THEN 'null_value' WHEN u[1] < 0.04 THEN 'out_of_range_spike'
                   WHEN u[1] < 0.06 THEN 'late_event' END AS fault
    FROM (
        SELECT *, list_transform(
            ['fault', 'size', 'delay', 'duplicate'],
            lambda purpose: ('0x' || md5('42:' || purpose || ':' || reading_id)[:8])::BIGINT / 4294967296
        ) AS u
        FROM good_readings
    )
)
