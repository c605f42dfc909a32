WITH weeks AS (
    SELECT *, report_date - ((report_date - DATE '2024-02-15') % 7)::INT AS run_date
    FROM store_events
    WHERE report_date BETWEEN DATE '2024-02-15' AND DATE '2024-04-03'
)
SELECT run_date, event_type, count(*) AS events, count(DISTINCT account_id) AS accounts,
       run_date < DATE '2024-03-07' AS before_stop
FROM weeks
GROUP BY run_date, event_type
