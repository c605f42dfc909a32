"""Completeness and latency checks for event delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_date

from tallymill.functions.dates import local_day
from tallymill.jobs.tables import read_table
from tallymill.operators.timeline import find_missing_days


def late_arrival_audit(
    spark: SparkSession, data_dir: str, allowed_days: int = 3
) -> DataFrame:
    """Bucket each daily partition's events by arrival lag from their local event date, and count duplicates."""
    lag_days = unix_date("report_date") - local_day("event_ms", "tz_offset_min")
    events = (
        read_table(spark, data_dir, "store_events")
        .groupBy("event_id", "report_date", lag_days.alias("lag"))
        .count()
    )
    lag_days = col("lag")
    return events.groupBy("report_date").agg(
        count_if(lag_days == 0).alias("on_time"),
        count_if(lag_days.between(1, allowed_days)).alias("within_latency"),
        count_if(lag_days > allowed_days).alias("too_late"),
        count_if(lag_days < 0).alias("clock_ahead"),
        count_if(lag_days.isNull()).alias("no_time"),
        F.sum(col("count") - 1).alias("copies"),
    )


def missing_days_by_storefront(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no events for each storefront, as backfill candidates."""
    events, storefronts = (
        read_table(spark, data_dir, name) for name in ("store_events", "storefronts")
    )
    return find_missing_days(events, storefronts, "storefront_id", "report_date")
