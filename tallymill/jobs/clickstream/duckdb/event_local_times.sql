WITH timed AS (
    SELECT event_id, epoch_ms(event_ms) AS utc, epoch_ms(event_ms - coalesce(tz_offset_min, 0)::BIGINT * 60000) AS wall
    FROM store_events
)
SELECT event_id,
       strftime(wall, '%Y-%m-%d') AS local_date,
       strftime(wall, '%Y-%m-%d %H:%M:%S') AS local_time,
       strftime(utc, '%Y-%m-%d %H:%M:%S') AS utc_time
FROM timed
