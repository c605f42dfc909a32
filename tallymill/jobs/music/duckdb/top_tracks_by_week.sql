WITH weekly AS (
    SELECT play_date - ((isodow(play_date) + 2) % 7)::INT AS week_start, label_name, track_id,
           count(DISTINCT play_id) AS plays
    FROM music_plays JOIN tracks USING (track_id)
    WHERE play_ms >= 30000 AND label_name IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start, label_name ORDER BY plays DESC, track_id)::INT AS place
    FROM weekly
)
SELECT this.week_start, this.label_name, this.place, this.track_id, this.plays, earlier.place AS previous_place
FROM ranked this
LEFT JOIN ranked earlier ON earlier.track_id = this.track_id AND earlier.week_start = this.week_start - 7
WHERE this.place <= 5
