SELECT account_id, device_id, event_id, report_date
FROM store_events e
WHERE EXISTS (FROM music_plays p WHERE p.account_id = e.account_id AND p.device_id = e.device_id)
