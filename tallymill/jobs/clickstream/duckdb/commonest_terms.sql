SELECT search_term, count(*) AS searches, count(DISTINCT account_id) AS accounts
FROM store_events
WHERE search_term IS NOT NULL
GROUP BY search_term
ORDER BY searches DESC, search_term
LIMIT 10
