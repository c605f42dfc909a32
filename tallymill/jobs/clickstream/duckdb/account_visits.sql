WITH once AS (
    SELECT DISTINCT event_id, account_id, event_ms, event_type
    FROM store_events
    WHERE account_id IS NOT NULL AND event_ms IS NOT NULL
),
paused AS (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY account_id ORDER BY event_ms) AS pause FROM once),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY account_id ORDER BY event_ms) AS visit FROM paused
)
SELECT account_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS events,
       count(*) FILTER (event_type = 'buy') AS buys,
       epoch_ms(start_ms)::DATE <> epoch_ms(end_ms)::DATE AS spills
FROM numbered
GROUP BY account_id, visit
