WITH latest AS (
    FROM tickets
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY modified_at DESC, state DESC, component DESC, created_at DESC
    ) = 1
),
days AS (
    SELECT *, unnest(generate_series(DATE '2023-07-25', DATE '2024-01-24', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM latest
)
SELECT component, backlog_date,
       count(*) FILTER (created_at::DATE <= backlog_date
           AND (lower(state) NOT IN ('verify', 'closed') OR backlog_date < modified_at::DATE)) AS open_tickets
FROM days
GROUP BY component, backlog_date
