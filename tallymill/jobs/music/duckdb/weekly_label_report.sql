WITH scoped AS (
    SELECT *, unnest(CASE WHEN country_code = 'US' THEN ['US', 'WW'] ELSE ['WW'] END) AS scope
    FROM music_plays LEFT JOIN tracks USING (track_id) LEFT JOIN storefronts USING (storefront_id)
)
SELECT scope AS sheet, label_name,
       count(*) FILTER (play_date >= DATE '2024-05-17') AS week_plays,
       count(*) FILTER (play_date BETWEEN DATE '2024-05-10' AND DATE '2024-05-16') AS prior_plays,
       count(*) AS total_plays,
       coalesce(sum(royalty) FILTER (play_date >= DATE '2024-05-17'), 0)::DECIMAL(22, 6) AS week_royalty
FROM scoped
WHERE play_date < DATE '2024-05-24'
GROUP BY ALL
