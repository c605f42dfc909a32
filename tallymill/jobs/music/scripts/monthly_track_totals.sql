-- Each track's totals per month of 2024, one load per month.

create-->CREATE TABLE monthly_track_totals (
    month_start DATE, track_id BIGINT, plays BIGINT, listeners BIGINT, royalty DECIMAL(22, 6)
) USING parquet;

january-->INSERT INTO monthly_track_totals
SELECT DATE '2024-01-01', track_id, count(*), count(DISTINCT account_id), sum(royalty)
FROM music_plays WHERE play_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' GROUP BY track_id;

february-->INSERT INTO monthly_track_totals
SELECT DATE '2024-02-01', track_id, count(*), count(DISTINCT account_id), sum(royalty)
FROM music_plays WHERE play_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' GROUP BY track_id;

march-->INSERT INTO monthly_track_totals
SELECT DATE '2024-03-01', track_id, count(*), count(DISTINCT account_id), sum(royalty)
FROM music_plays WHERE play_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' GROUP BY track_id;

april-->INSERT INTO monthly_track_totals
SELECT DATE '2024-04-01', track_id, count(*), count(DISTINCT account_id), sum(royalty)
FROM music_plays WHERE play_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30' GROUP BY track_id;

may-->INSERT INTO monthly_track_totals
SELECT DATE '2024-05-01', track_id, count(*), count(DISTINCT account_id), sum(royalty)
FROM music_plays WHERE play_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31' GROUP BY track_id;
