SELECT date_trunc('month', play_date)::DATE AS month_start, track_id,
       count(*) AS plays, count(DISTINCT account_id) AS listeners, sum(royalty)::DECIMAL(22, 6) AS royalty
FROM music_plays
WHERE play_date BETWEEN DATE '2024-01-01' AND DATE '2024-05-31'
GROUP BY ALL
