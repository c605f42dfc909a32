WITH period AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS day FROM store_events
),
missing AS (
    SELECT storefront_id, unnest((SELECT list(day) FROM period)) AS day FROM storefronts
    EXCEPT SELECT storefront_id, report_date FROM store_events
),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY storefront_id ORDER BY day)::INT AS run FROM missing)
SELECT storefront_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM runs
GROUP BY storefront_id, run
