SELECT 'given' AS run_name, DATE '2024-02-29' AS as_of, event_type, count(*) AS events
FROM store_events WHERE report_date <= DATE '2024-02-29' AND tab = 'what''s new' GROUP BY event_type
UNION ALL
SELECT 'default', DATE '2024-03-25', event_type, count(*)
FROM store_events WHERE report_date <= DATE '2024-03-25' GROUP BY event_type
