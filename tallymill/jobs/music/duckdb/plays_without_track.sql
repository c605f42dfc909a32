SELECT track_id, play_id, play_date, royalty
FROM music_plays p
WHERE NOT EXISTS (FROM tracks t WHERE t.track_id = p.track_id)
