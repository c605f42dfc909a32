WITH located AS (SELECT * FROM store_events LEFT JOIN storefronts USING (storefront_id)),
items(statement_no, label, item, account_id) AS (
    SELECT 2, NULL, device_id, account_id FROM located
    UNION ALL
    SELECT 3, 'US, weekly', (report_date - ((isodow(report_date) + 2) % 7)::INT)::VARCHAR, account_id
    FROM located WHERE country_code = 'US'
    UNION ALL
    SELECT 4, 'what''s new', search_term, account_id FROM located WHERE tab = 'what''s new'
    UNION ALL
    SELECT 5, 'q1', event_type, account_id FROM located WHERE year(report_date) = 2024 AND quarter(report_date) = 1
)
SELECT statement_no, label, item, count(*) AS events, count(DISTINCT account_id) AS accounts FROM items GROUP BY ALL
