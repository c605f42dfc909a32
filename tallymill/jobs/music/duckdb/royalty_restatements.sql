WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY play_id
        ORDER BY loaded_at DESC, royalty DESC, play_date DESC, account_id DESC, device_id DESC, storefront_id DESC,
                 track_id DESC
    ) AS age
    FROM music_plays
),
closed AS (
    SELECT play_id, royalty FROM versions WHERE loaded_at < DATE '2024-04-01'
    QUALIFY age = min(age) OVER (PARTITION BY play_id)
)
SELECT date_trunc('month', play_date)::DATE AS play_month, label_name,
       count(*) FILTER (closed.play_id IS NULL) AS late_plays,
       count(closed.play_id) FILTER (closed.royalty IS DISTINCT FROM versions.royalty) AS corrected_plays,
       coalesce(sum(closed.royalty), 0)::DECIMAL(22, 6) AS closed_royalty,
       coalesce(sum(versions.royalty), 0)::DECIMAL(22, 6) AS royalty
FROM versions
LEFT JOIN closed USING (play_id)
LEFT JOIN tracks USING (track_id)
WHERE age = 1 AND play_date < DATE '2024-04-01'
GROUP BY play_month, label_name
