SELECT id, component, state, modified_at FROM tickets WHERE modified_at::DATE >= DATE '2024-01-20'
