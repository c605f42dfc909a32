WITH lags AS (
    SELECT event_id, report_date,
           report_date - epoch_ms(event_ms - coalesce(tz_offset_min, 0)::BIGINT * 60000)::DATE AS days
    FROM store_events
)
SELECT report_date,
       count(DISTINCT event_id) FILTER (days = 0) AS on_time,
       count(DISTINCT event_id) FILTER (days BETWEEN 1 AND 3) AS within_latency,
       count(DISTINCT event_id) FILTER (days > 3) AS too_late,
       count(DISTINCT event_id) FILTER (days < 0) AS clock_ahead,
       count(DISTINCT event_id) FILTER (days IS NULL) AS no_time,
       count(*) - count(DISTINCT event_id) AS copies
FROM lags
GROUP BY report_date
