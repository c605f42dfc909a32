WITH slots AS (
    FROM calendar_slots
    WHERE regexp_full_match(start_time, '[0-2][0-9]:[0-5][0-9]')
      AND regexp_full_match(end_time, '[0-2][0-9]:[0-5][0-9]')
      AND start_time < end_time AND end_time <= '24:00'
),
gaps AS (
    SELECT DISTINCT match_id, end_time AS free_start,
           (SELECT min(start_time) FROM slots o WHERE o.match_id = s.match_id AND o.end_time > s.end_time) AS free_end
    FROM slots s
)
SELECT *, date_diff('minute', free_start::TIME, free_end::TIME)::INT AS minutes FROM gaps WHERE free_start < free_end
