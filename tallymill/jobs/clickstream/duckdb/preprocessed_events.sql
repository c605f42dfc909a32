WITH once AS (
    SELECT DISTINCT *, epoch_ms(event_ms - coalesce(tz_offset_min, 0)::BIGINT * 60000)::DATE AS local_date
    FROM store_events
)
SELECT event_id,
       CASE WHEN event_ms IS NULL THEN 'no_time' WHEN report_date < local_date THEN 'clock_ahead'
            WHEN report_date - local_date > 3 THEN 'too_late' ELSE 'published' END AS status,
       local_date, report_date, account_id, market, replace(search_term, chr(10), ' ') AS search_term,
       len(impressions)::INT AS impression_count
FROM once LEFT JOIN storefronts USING (storefront_id)
