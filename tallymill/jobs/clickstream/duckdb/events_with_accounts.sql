SELECT e.event_id, e.account_id, e.storefront_id AS event_storefront_id, a.plan, a.storefront_id AS home_storefront_id
FROM store_events e
LEFT JOIN accounts a ON e.account_id = a.account_id AND a.device_count > 0
