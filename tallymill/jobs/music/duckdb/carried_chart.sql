WITH RECURSIVE weekly AS (
    SELECT play_date - ((play_date - DATE '2024-01-05') % 7)::INT AS run_date, track_id, count(*) AS plays
    FROM music_plays
    WHERE play_date BETWEEN DATE '2024-01-05' AND DATE '2024-05-30' AND track_id IS NOT NULL
    GROUP BY ALL
),
-- Each run also has a row without a track, which carries the recursion over weeks without a chart.
chart AS (
    SELECT DATE '2023-12-29' AS run_date, NULL::BIGINT AS track_id, 0 AS place, 0::BIGINT AS plays,
           0::BIGINT AS score, 0 AS streak
    UNION ALL
    SELECT run_date, track_id, row_number() OVER (ORDER BY sum(points) DESC, track_id)::INT AS place,
           sum(n)::BIGINT, sum(points)::BIGINT, max(weeks) + 1
    FROM (
        SELECT run_date + 7 AS run_date, track_id, 0 AS n, score // 2 AS points, streak AS weeks FROM chart
        UNION ALL
        SELECT weekly.run_date, weekly.track_id, weekly.plays, 10 * weekly.plays, 0
        FROM weekly JOIN chart ON chart.track_id IS NULL AND weekly.run_date = chart.run_date + 7
    )
    WHERE run_date <= DATE '2024-05-24'
    GROUP BY run_date, track_id
    QUALIFY track_id IS NULL OR (sum(points) > 0 AND place <= 100)
)
FROM chart WHERE track_id IS NOT NULL
