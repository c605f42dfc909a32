SELECT account_id AS "ACCOUNT_ID", display_name AS "DISPLAY_NAME", plan AS "PLAN", balance AS "BALANCE" FROM accounts
