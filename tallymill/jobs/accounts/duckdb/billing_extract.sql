SELECT account_id, display_name, plan, balance FROM accounts
