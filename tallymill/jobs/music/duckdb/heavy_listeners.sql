WITH listeners AS (
    SELECT a.account_id, s.market, count(DISTINCT p.play_id) AS plays
    FROM music_plays p
    JOIN accounts a ON a.account_id = p.account_id
    JOIN storefronts s ON s.storefront_id = a.storefront_id
    WHERE p.play_ms >= 30000 AND s.market IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(plays) OVER markets / count(*) OVER markets AS market_average
FROM listeners
WINDOW markets AS (PARTITION BY market)
QUALIFY plays > market_average
