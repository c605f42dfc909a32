-- Loads the events of the seven days from {0}, then summarises them. Both loads replace that run date.

detail_table-->CREATE TABLE IF NOT EXISTS weekly_event_detail (
    event_id BIGINT, report_date DATE, account_id BIGINT, event_type STRING
) USING parquet PARTITIONED BY (run_date DATE);

summary_table-->CREATE TABLE IF NOT EXISTS weekly_event_summary (
    event_type STRING, events BIGINT, accounts BIGINT
) USING parquet PARTITIONED BY (run_date DATE);

detail-->INSERT OVERWRITE weekly_event_detail PARTITION (run_date = {0})
SELECT event_id, report_date, account_id, event_type
FROM store_events
WHERE report_date BETWEEN {0} AND date_add({0}, 6);

summary-->INSERT OVERWRITE weekly_event_summary PARTITION (run_date = {0})
SELECT event_type, count(*), count(DISTINCT account_id)
FROM weekly_event_detail
WHERE run_date = {0}
GROUP BY event_type;
