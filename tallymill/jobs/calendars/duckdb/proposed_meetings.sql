WITH slots AS (
    FROM calendar_slots
    WHERE regexp_full_match(start_time, '[0-2][0-9]:[0-5][0-9]')
      AND regexp_full_match(end_time, '[0-2][0-9]:[0-5][0-9]')
      AND start_time < end_time AND end_time <= '24:00'
),
candidates AS (
    SELECT match_id, start AS meeting_start, left((start::TIME + INTERVAL 30 MINUTE)::VARCHAR, 5) AS meeting_end
    FROM (SELECT match_id, '09:00' AS start FROM calendar_slots UNION SELECT match_id, end_time FROM slots)
    WHERE start BETWEEN '09:00' AND '17:30'
),
free AS (
    FROM candidates c
    WHERE NOT EXISTS (
        FROM slots s WHERE s.match_id = c.match_id AND start_time < meeting_end AND end_time > meeting_start
    )
)
SELECT match_id, min(meeting_start) AS meeting_start, min(meeting_end) AS meeting_end
FROM (SELECT DISTINCT match_id FROM calendar_slots) LEFT JOIN free USING (match_id)
GROUP BY match_id
