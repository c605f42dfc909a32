SELECT event_id, report_date, account_id, tab, tz_offset_min
FROM store_events
WHERE event_type = 'click'
  AND tab IN ('home', 'games', 'what''s new', '')
  AND tz_offset_min IN (480, 420, 360, 300, 0, -60, -330)
