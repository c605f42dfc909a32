SELECT tab, count(search_term) AS terms FROM store_events WHERE tab IS NOT NULL GROUP BY tab
