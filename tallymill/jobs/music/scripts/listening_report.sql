-- Plays per genre and per market, up to and including {0}.
-- Grouping each lookup by its key tells Spark that it adds no rows, so a sheet skips the join it does not need.
-- The hint puts a shuffle between that grouping and the join, without which Spark could not split a hit's plays.

prepare-->CREATE OR REPLACE TEMPORARY VIEW reported_plays AS
SELECT account_id,
       coalesce(nullif(genre, ''), 'unknown') AS genre,
       coalesce(nullif(market, ''), 'unknown') AS market
FROM music_plays
LEFT JOIN (SELECT /*+ REBALANCE */ track_id, max(genre) AS genre FROM tracks GROUP BY track_id) USING (track_id)
LEFT JOIN (SELECT storefront_id, max(market) AS market FROM storefronts GROUP BY storefront_id) USING (storefront_id)
WHERE play_date <= {0};

by_genre-->SELECT genre, count(*) AS plays
FROM reported_plays
GROUP BY genre
ORDER BY genre;

by_market-->SELECT market, count(*) AS plays, count(DISTINCT account_id) AS listeners
FROM reported_plays
GROUP BY market
ORDER BY market;
