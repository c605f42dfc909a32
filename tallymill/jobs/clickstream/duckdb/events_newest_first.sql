SELECT row_number() OVER (ORDER BY event_ms DESC NULLS LAST, event_id) AS position, event_id, event_ms, account_id
FROM store_events
