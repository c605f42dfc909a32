SELECT event_id, replace(search_term, chr(10), ' ') AS one_line FROM store_events
