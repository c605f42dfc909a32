SELECT track_id, play_id, play_date, label_name, genre FROM music_plays JOIN tracks USING (track_id)
