WITH trials AS (
    SELECT account_id, try_cast(trial_start AS DATE) AS first_day, try_cast(trial_end AS DATE) AS last_day
    FROM accounts
    WHERE regexp_full_match(trial_start, '\d{4}-\d\d-\d\d') AND regexp_full_match(trial_end, '\d{4}-\d\d-\d\d')
      AND trial_start >= '0001' AND trial_end >= '0001'
)
SELECT account_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS trial_day FROM trials
