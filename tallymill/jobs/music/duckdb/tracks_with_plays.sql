SELECT track_id, play_id, play_ms, label_name FROM music_plays RIGHT JOIN tracks USING (track_id)
