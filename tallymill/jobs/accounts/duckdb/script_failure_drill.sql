SELECT 'all; any' AS tag, plan, count(*) AS accounts, sum(balance)::DECIMAL(22, 2) AS balance
FROM accounts GROUP BY plan
UNION ALL
SELECT 'owing --> call', plan, count(*), sum(balance)::DECIMAL(22, 2)
FROM accounts WHERE balance < 0 GROUP BY plan
