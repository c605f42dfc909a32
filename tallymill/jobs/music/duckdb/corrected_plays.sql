SELECT play_id, play_date, royalty, loaded_at,
       CASE WHEN bool_and(loaded_at < TIMESTAMP '2024-04-01') OVER play THEN 'kept'
            WHEN bool_and(loaded_at >= TIMESTAMP '2024-04-01') OVER play THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM music_plays
WINDOW play AS (PARTITION BY play_id)
QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY loaded_at DESC, royalty DESC NULLS LAST, play_date DESC) = 1
