SELECT match_id, pos, least(a.start_time, b.start_time) AS start_time, least(a.end_time, b.end_time) AS end_time
FROM calendar_slots a JOIN calendar_slots b USING (match_id, pos)
WHERE a.owner = 'a' AND b.owner = 'b'
