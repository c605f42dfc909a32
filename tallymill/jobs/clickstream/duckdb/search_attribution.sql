WITH once AS (
    SELECT DISTINCT event_id, account_id, device_id, event_ms, event_type, search_term
    FROM store_events
    WHERE account_id IS NOT NULL AND device_id IS NOT NULL AND event_ms IS NOT NULL
),
searches AS (SELECT * FROM once WHERE event_type = 'search'),
credits AS (
    SELECT s.event_id, c.event_type AS conversion
    FROM once AS c
    JOIN searches AS s USING (account_id, device_id)
    WHERE c.event_type IN ('download', 'buy') AND c.event_ms - s.event_ms BETWEEN 0 AND 1800000
    QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY s.event_ms DESC, s.event_id DESC) = 1
)
SELECT search_term, count(DISTINCT event_id) AS searches,
       count(DISTINCT event_id) FILTER (conversion IS NOT NULL) AS converted_searches,
       count(*) FILTER (conversion = 'download') AS downloads, count(*) FILTER (conversion = 'buy') AS buys
FROM searches LEFT JOIN credits USING (event_id)
GROUP BY search_term
