-- Builds the intermediate tables behind the label reports, for the plays from {0} to {1}.

plays_table-->CREATE TABLE IF NOT EXISTS labelled_plays (
    play_id BIGINT, play_date DATE, account_id BIGINT, device_id STRING, storefront_id BIGINT, track_id BIGINT,
    play_ms INT, royalty DECIMAL(12, 6), loaded_at TIMESTAMP_NTZ, label_name STRING, country_code STRING
) USING parquet;

totals_table-->CREATE TABLE IF NOT EXISTS label_days (
    play_date DATE, label_name STRING, plays BIGINT, listeners BIGINT, royalty DECIMAL(22, 6)
) USING parquet PARTITIONED BY (scope STRING);

plays-->INSERT OVERWRITE labelled_plays
SELECT play_id, play_date, account_id, device_id, storefront_id, track_id, play_ms, royalty, loaded_at,
       label_name, country_code
FROM music_plays
LEFT JOIN tracks USING (track_id)
LEFT JOIN storefronts USING (storefront_id)
WHERE play_date BETWEEN {0} AND {1};

worldwide-->INSERT OVERWRITE label_days PARTITION (scope = 'WW')
SELECT play_date, label_name, count(*), count(DISTINCT account_id), sum(royalty)
FROM labelled_plays
GROUP BY play_date, label_name;

us-->INSERT OVERWRITE label_days PARTITION (scope = 'US')
SELECT play_date, label_name, count(*), count(DISTINCT account_id), sum(royalty)
FROM labelled_plays
WHERE country_code = 'US'
GROUP BY play_date, label_name;
