-- Loads each genre's totals for the calendar month that starts on {0}.
-- A dynamic overwrite lets runs go side by side. It would keep a run date that has become empty, hence `clear`.
-- Repeated plays are summed before the join, and Spark's skew join splits the listeners of a hit.

create-->CREATE TABLE IF NOT EXISTS monthly_genre_totals (
    genre STRING, plays BIGINT, listeners BIGINT, royalty DECIMAL(22, 6)
) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (run_date DATE);

clear-->ALTER TABLE monthly_genre_totals DROP IF EXISTS PARTITION (run_date = {0});

load-->INSERT OVERWRITE monthly_genre_totals
WITH per_listener AS (
    SELECT track_id, account_id, count(*) AS plays, sum(royalty) AS royalty
    FROM music_plays
    WHERE play_date >= {0} AND play_date < add_months({0}, 1)
    GROUP BY track_id, account_id
)
SELECT genre, sum(plays), count(DISTINCT account_id), sum(royalty), {0}
FROM per_listener
LEFT JOIN tracks USING (track_id)
GROUP BY genre;
