SELECT coalesce(event[39:-2], '') AS business_group, count(*) AS tickets
FROM tickets
WHERE component = 'Data Desk' AND created_at::DATE > DATE '2023-07-24'
GROUP BY ALL
