WITH scoped AS (
    SELECT *, unnest(CASE WHEN country_code = 'US' THEN ['US', 'WW'] ELSE ['WW'] END) AS scope
    FROM music_plays LEFT JOIN tracks USING (track_id) LEFT JOIN storefronts USING (storefront_id)
)
SELECT scope, play_date, label_name,
       count(*) AS plays, count(DISTINCT account_id) AS listeners, sum(royalty)::DECIMAL(22, 6) AS royalty
FROM scoped
WHERE play_date BETWEEN DATE '2024-01-05' AND DATE '2024-05-23'
GROUP BY ALL
