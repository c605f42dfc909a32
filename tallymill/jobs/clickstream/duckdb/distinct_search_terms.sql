SELECT DISTINCT search_term FROM store_events
