SELECT * FROM sensor_readings_raw
UNION ALL
SELECT * FROM sensor_readings_raw WHERE ('0x' || md5('42:duplicate:' || reading_id)[:8])::BIGINT / 4294967296 < 0.01
