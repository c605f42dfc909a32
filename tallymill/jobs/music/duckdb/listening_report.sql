WITH plays AS (
    SELECT account_id,
           coalesce(nullif(genre, ''), 'unknown') AS genre,
           coalesce(nullif(market, ''), 'unknown') AS market
    FROM music_plays LEFT JOIN tracks USING (track_id) LEFT JOIN storefronts USING (storefront_id)
    WHERE play_date <= DATE '2024-05-23'
),
sheet_rows (sheet, row_no, cells) AS (
    VALUES ('by_genre', 1, ['Plays per genre; scope=all']),
           ('by_genre', 8, ['GENRE', 'PLAYS']),
           ('by_market', 8, ['MARKET', 'PLAYS', 'LISTENERS'])
    UNION ALL
    SELECT 'by_genre', 8 + row_number() OVER (ORDER BY genre), [genre, count(*)::VARCHAR] FROM plays GROUP BY genre
    UNION ALL
    SELECT 'by_market', 8 + row_number() OVER (ORDER BY market),
           [market, count(*)::VARCHAR, count(DISTINCT account_id)::VARCHAR]
    FROM plays GROUP BY market
)
SELECT sheet, row_no::INT AS row_no, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS value
FROM sheet_rows
