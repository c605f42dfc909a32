-- Balances per plan. The fourth statement fails on purpose; the fifth must never run.

CREATE TABLE plan_balances (tag STRING, plan STRING, accounts BIGINT, balance DECIMAL(22, 2)) USING parquet;

INSERT INTO plan_balances
SELECT 'all; any', plan, count(*), sum(balance) FROM accounts GROUP BY plan;

INSERT INTO plan_balances
SELECT 'owing --> call', plan, count(*), sum(balance) FROM accounts WHERE balance < 0 GROUP BY plan;

SELECT * FROM table_that_does_not_exist;

INSERT INTO plan_balances
SELECT 'never', plan, count(*), sum(balance) FROM accounts GROUP BY plan;
