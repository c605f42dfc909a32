SELECT month(play_date)::INT AS month, count(royalty) AS plays FROM music_plays GROUP BY ALL
