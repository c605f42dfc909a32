SELECT event_id, account_id, device_id, storefront_id, event_type
FROM store_events
WHERE event_type IN ('download', 'buy') AND (account_id IS NULL OR device_id IS NULL OR storefront_id IS NULL)
