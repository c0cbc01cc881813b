SELECT partition_id, msg_offset, reading_id, device_id, timestamp, arrival_time, window_end,
       stream_time - INTERVAL 30 SECOND AS watermark
FROM stream_times
WHERE window_end <= watermark
