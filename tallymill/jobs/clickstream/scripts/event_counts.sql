-- Events per type, up to the date {0}.
SELECT {0} AS as_of, event_type, count(*) AS events
FROM store_events
WHERE report_date <= {0}
GROUP BY event_type
