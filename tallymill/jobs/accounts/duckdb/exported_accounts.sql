SELECT account_id, display_name, branch_code, device_count, balance, created_at, note FROM accounts
