SELECT event_id, account_id, report_date, event_type FROM store_events
UNION ALL SELECT play_id, account_id, play_date, 'play' FROM music_plays
UNION ALL SELECT account_id, account_id, created_at::DATE, 'signup' FROM accounts
