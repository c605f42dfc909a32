WITH once AS (
    SELECT DISTINCT event_id, account_id, storefront_id,
           epoch_ms(event_ms - coalesce(tz_offset_min, 0)::BIGINT * 60000) AS wall
    FROM store_events
    WHERE event_ms IS NOT NULL
)
SELECT market, isodow(wall)::INT AS weekday, hour(wall)::INT AS local_hour,
       count(*) AS events, count(DISTINCT account_id) AS accounts
FROM once LEFT JOIN storefronts USING (storefront_id)
GROUP BY ALL
