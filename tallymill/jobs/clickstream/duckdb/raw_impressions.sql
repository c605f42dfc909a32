SELECT event_id, unnest(CASE WHEN len(impressions) > 0 THEN impressions ELSE [NULL] END) AS impression
FROM store_events
