WITH uses AS (
    SELECT account_id, device_id, 'store' AS service FROM store_events
    UNION ALL SELECT account_id, device_id, 'music' FROM music_plays
),
users AS (
    SELECT CASE WHEN count(DISTINCT service) = 2 THEN 'both' ELSE min(service) END AS bundle,
           count(DISTINCT device_id) AS n
    FROM uses
    WHERE account_id IS NOT NULL
    GROUP BY account_id
),
buckets AS (
    SELECT bundle,
           CASE WHEN n BETWEEN 1 AND 10 THEN n::VARCHAR ELSE '11+' END AS histogram,
           CASE WHEN n BETWEEN 1 AND 10 THEN n::INT ELSE 12 END AS histogram_sort,
           count(*) AS accounts,
           sum(n)::BIGINT AS devices
    FROM users
    GROUP BY ALL
)
SELECT *, devices / nullif(sum(devices) OVER (PARTITION BY bundle), 0) AS share FROM buckets
