-- Accounts with more listens than the average listener of their market.
-- The averages are joined back, because a window would gather each market's listeners in one task.
-- Both uses of `listeners` read the same columns from behind the hint's shuffle, so Spark computes it only once.
WITH listens AS (
    SELECT account_id, count(DISTINCT play_id) AS plays
    FROM music_plays
    WHERE play_ms >= 30000
    GROUP BY account_id
),
listeners AS (
    SELECT /*+ REBALANCE */ account_id, market, plays
    FROM listens
    JOIN accounts USING (account_id)
    JOIN storefronts USING (storefront_id)
    WHERE market IS NOT NULL
)
SELECT account_id, market, plays, market_average
FROM listeners
JOIN (SELECT market, sum(plays) / count(account_id) AS market_average FROM listeners GROUP BY market) USING (market)
WHERE plays > market_average
