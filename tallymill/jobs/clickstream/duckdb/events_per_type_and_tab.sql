SELECT event_type, tab, count(*) AS count FROM store_events GROUP BY ALL
