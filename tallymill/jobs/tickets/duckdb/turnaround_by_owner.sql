WITH latest AS (
    SELECT *, modified_at::DATE - created_at::DATE AS days
    FROM tickets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        modified_at DESC, state DESC, created_at DESC, owner DESC NULLS LAST, priority DESC NULLS LAST) = 1
)
SELECT coalesce(owner[20:-2], '') AS owner_name, priority, count(*) AS tickets,
       sum(days) / count(*) AS mean_days, median(days)::DOUBLE AS median_days
FROM latest
WHERE lower(state) IN ('verify', 'closed')
GROUP BY ALL
