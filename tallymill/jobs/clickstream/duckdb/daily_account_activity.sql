SELECT account_id, activity_date, events, plays
FROM (SELECT account_id, report_date AS activity_date, count(*) AS events FROM store_events GROUP BY ALL)
FULL JOIN (SELECT account_id, play_date AS activity_date, count(*) AS plays FROM music_plays GROUP BY ALL)
USING (account_id, activity_date)
