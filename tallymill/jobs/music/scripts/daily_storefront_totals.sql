-- Loads each storefront's totals for the day {0}.
-- A dynamic overwrite lets runs go side by side. It would keep a run date that has become empty, hence `clear`.

create-->CREATE TABLE IF NOT EXISTS daily_storefront_totals (
    storefront_id BIGINT, plays BIGINT, listeners BIGINT, royalty DECIMAL(22, 6)
) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (run_date DATE);

clear-->ALTER TABLE daily_storefront_totals DROP IF EXISTS PARTITION (run_date = {0});

load-->INSERT OVERWRITE daily_storefront_totals
SELECT storefront_id, count(*), count(DISTINCT account_id), sum(royalty), {0}
FROM music_plays
WHERE play_date = {0}
GROUP BY storefront_id;
