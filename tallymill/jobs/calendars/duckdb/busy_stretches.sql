WITH slots AS (
    FROM calendar_slots
    WHERE regexp_full_match(start_time, '[0-2][0-9]:[0-5][0-9]')
      AND regexp_full_match(end_time, '[0-2][0-9]:[0-5][0-9]')
      AND start_time < end_time AND end_time <= '24:00'
),
openings AS (
    SELECT DISTINCT match_id, start_time AS busy_start
    FROM slots s
    WHERE NOT EXISTS (
        FROM slots o WHERE o.match_id = s.match_id AND o.start_time < s.start_time AND o.end_time >= s.start_time)
)
SELECT s.match_id, busy_start, max(end_time) AS busy_end, count(*) AS slots, count(DISTINCT owner) AS owners
FROM slots s ASOF JOIN openings o ON o.match_id = s.match_id AND s.start_time >= o.busy_start
GROUP BY ALL
