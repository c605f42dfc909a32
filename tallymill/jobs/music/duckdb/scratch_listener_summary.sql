SELECT account_id, count(*) AS plays, count(DISTINCT track_id) AS tracks, max(play_date) AS last_played
FROM music_plays
WHERE play_ms >= 30000
GROUP BY account_id
