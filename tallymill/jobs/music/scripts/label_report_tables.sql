-- Fills the tables of the label report for the run date {0}. Every load replaces its table's rows.
-- Plays are summed per track before labels are looked up, so a hit is at most two rows in that join.

regions_table-->CREATE TABLE IF NOT EXISTS label_week_regions (
    is_us BOOLEAN, label_name STRING, week_plays BIGINT, prior_plays BIGINT, total_plays BIGINT,
    week_royalty DECIMAL(22, 6)
) USING parquet;

us_table-->CREATE TABLE IF NOT EXISTS label_week_us (
    label_name STRING, week_plays BIGINT, prior_plays BIGINT, total_plays BIGINT, week_royalty DECIMAL(22, 6)
) USING parquet;

worldwide_table-->CREATE TABLE IF NOT EXISTS label_week_ww LIKE label_week_us;

regions-->INSERT OVERWRITE label_week_regions
WITH per_track AS (
    SELECT country_code <=> 'US' AS is_us,
           track_id,
           count_if(datediff({0}, play_date) <= 7) AS week_plays,
           count_if(datediff({0}, play_date) BETWEEN 8 AND 14) AS prior_plays,
           count(*) AS total_plays,
           sum(royalty) FILTER (WHERE datediff({0}, play_date) <= 7) AS week_royalty
    FROM music_plays
    LEFT JOIN storefronts USING (storefront_id)
    WHERE play_date < {0}
    GROUP BY is_us, track_id
)
SELECT is_us, label_name, sum(week_plays), sum(prior_plays), sum(total_plays), coalesce(sum(week_royalty), 0)
FROM per_track
LEFT JOIN tracks USING (track_id)
GROUP BY is_us, label_name;

us-->INSERT OVERWRITE label_week_us
SELECT label_name, week_plays, prior_plays, total_plays, week_royalty
FROM label_week_regions
WHERE is_us;

worldwide-->INSERT OVERWRITE label_week_ww
SELECT label_name, sum(week_plays), sum(prior_plays), sum(total_plays), sum(week_royalty)
FROM label_week_regions
GROUP BY label_name;
