SELECT account_id, branch_code, repeat('0', 4 - length(branch_code)) || branch_code AS padded_code FROM accounts
