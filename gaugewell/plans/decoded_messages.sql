-- Every message with its status and fields. The recursion reads one Avro item per step from the hex text.
WITH RECURSIVE layouts(schema_id, items) AS (
    VALUES (1, ['reading_id', 'device_id', 'metric', 'union', 'value', 'unit', 'timestamp']),
           (2, ['reading_id', 'device_id', 'union', 'firmware', 'metric', 'union', 'value', 'unit', 'timestamp'])
), framed AS (
    SELECT *, CASE WHEN hex(payload) LIKE '00________%' THEN ('0x' || hex(payload)[3:10])::BIGINT END AS schema_id
    FROM sensor_messages
), steps AS (
    SELECT topic, partition_id, msg_offset, items, hex(payload)[11:] AS rest, MAP {}::MAP(VARCHAR, VARCHAR) AS fields
    FROM framed JOIN layouts USING (schema_id)
    UNION ALL
    SELECT topic, partition_id, msg_offset, items[if(item = 'union' AND number = 0, 3, 2):], rest[used + 1:],
           map_concat(fields, MAP {item: content})
    FROM (
        SELECT *,
               CASE WHEN item = 'value' THEN 16
                    WHEN item IN ('union', 'timestamp') THEN len(digits)
                    WHEN number BETWEEN 0 AND len(rest) THEN len(digits) + 2 * number::BIGINT END AS used,
               CASE WHEN item = 'value' THEN array_to_string(list_reverse(regexp_extract_all(rest[:16], '..')), '')
                    WHEN item = 'union' THEN if(number IN (0, 1), '', NULL)
                    WHEN item = 'timestamp' THEN if(number BETWEEN 0 AND 253402300799999, number::VARCHAR, NULL)
                    ELSE try(decode(unhex(rest[len(digits) + 1:used]))) END AS content
        FROM (
            SELECT *, if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number
            FROM (
                SELECT *, list_sum(list_transform(
                    regexp_extract_all(digits, '..'),
                    lambda byte, place: (('0x' || byte)::INTEGER & 127)::HUGEINT << (7 * (place - 1))
                )) % (1::HUGEINT << 64) AS zigzag
                FROM (
                    SELECT *, items[1] AS item, regexp_extract(rest, '^(?:[89A-F].){0,9}[0-7].') AS digits
                    FROM steps WHERE len(items) > 0
                )
            )
        )
    )
    WHERE used <= len(rest) AND content IS NOT NULL
)
SELECT framed.*,
       CASE WHEN schema_id IS NULL THEN 'no_header' WHEN schema_id NOT IN (1, 2) THEN 'unknown_schema'
            WHEN fields IS NULL THEN 'bad_record' ELSE 'ok' END AS status,
       fields['reading_id'] AS reading_id, fields['device_id'] AS device_id, fields['metric'] AS metric,
       unhex(fields['value'])::BIT::DOUBLE AS value, fields['unit'] AS unit,
       epoch_ms(fields['timestamp']::BIGINT) AS timestamp, fields['firmware'] AS firmware
FROM framed LEFT JOIN (FROM steps WHERE len(items) = 0) USING (topic, partition_id, msg_offset)
