-- Events and accounts per device, per US report week, per search on one tab and per event type.

CREATE OR REPLACE TEMPORARY VIEW located_events AS
SELECT store_events.*, country_code
FROM store_events
LEFT JOIN storefronts USING (storefront_id);

SELECT device_id AS ITEM, count(*) AS EVENTS, count(DISTINCT account_id) AS ACCOUNTS
FROM located_events
GROUP BY ALL;

US, weekly-->SELECT string(next_day(report_date - 7, 'Friday')) AS ITEM, count(*) AS EVENTS,
       count(DISTINCT account_id) AS ACCOUNTS
FROM located_events
WHERE country_code = 'US'
GROUP BY ALL;

what's new-->SELECT search_term AS ITEM, count(*) AS EVENTS, count(DISTINCT account_id) AS ACCOUNTS
FROM located_events
WHERE tab = 'what\'s new'
GROUP BY ALL;

q1 -->SELECT event_type AS ITEM, count(*) AS EVENTS, count(DISTINCT account_id) AS ACCOUNTS
FROM located_events
WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY ALL;
