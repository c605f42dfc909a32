SELECT play_date, count(*) AS row_count, sum(royalty)::DECIMAL(22, 6) AS royalty, max(loaded_at) AS last_loaded_at
FROM music_plays
WHERE loaded_at < TIMESTAMP '2024-04-01' OR play_date BETWEEN DATE '2024-03-18' AND DATE '2024-04-07'
GROUP BY play_date
