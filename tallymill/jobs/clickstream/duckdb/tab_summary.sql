SELECT report_date, tab, count(*) AS events, count(DISTINCT account_id) AS accounts,
       coalesce(sum(len(impressions)), 0)::BIGINT AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type IN ('download', 'buy')) AS conversions
FROM (SELECT DISTINCT * FROM store_events)
GROUP BY report_date, tab
