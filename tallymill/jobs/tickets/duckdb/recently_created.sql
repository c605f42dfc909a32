SELECT id, component, state, created_at FROM tickets WHERE created_at::DATE > DATE '2023-07-24'
