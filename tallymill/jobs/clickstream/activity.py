"""Account activity and device usage metrics for the store and the music service."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from tallymill.functions.dates import local_hour, local_weekday
from tallymill.jobs.tables import DATE_COLUMNS, read_table
from tallymill.operators.counts import group_count
from tallymill.operators.histogram import bucket_label, bucket_sort_key
from tallymill.operators.joins import join_using
from tallymill.operators.selection import union_all


def local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events and distinct accounts by market, local weekday and local hour."""
    timestamped_events = read_table(spark, data_dir, "store_events").filter(
        col("event_ms").isNotNull()
    )
    deduped = timestamped_events.select(
        "event_id",
        "account_id",
        "storefront_id",
        local_weekday("event_ms", "tz_offset_min").alias("weekday"),
        local_hour("event_ms", "tz_offset_min").alias("local_hour"),
    ).distinct()
    return (
        deduped.join(
            read_table(spark, data_dir, "storefronts"), "storefront_id", "left"
        )
        .groupBy("market", "weekday", "local_hour")
        .agg(count("*").alias("events"), count_distinct("account_id").alias("accounts"))
    )


def events_per_type_and_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by event type and tab."""
    return group_count(
        read_table(spark, data_dir, "store_events"), ["event_type", "tab"]
    )


def tab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily engagement metrics per tab from deduplicated events. Conversions are downloads and purchases."""
    impression_count = coalesce(array_size("impressions"), lit(0)).alias("shown")
    events = read_table(spark, data_dir, "store_events")
    deduped = events.select(
        "event_id", "report_date", "tab", "account_id", "event_type", impression_count
    ).distinct()
    return deduped.groupBy("report_date", "tab").agg(
        count("*").alias("events"),
        count_distinct("account_id").alias("accounts"),
        F.sum("shown").alias("impressions"),
        count_if(col("event_type") == "click").alias("clicks"),
        count_if(col("event_type").isin("download", "buy")).alias("conversions"),
    )


def daily_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily event and play counts per account. Pre-aggregating gives each side one row per join key."""

    def count_daily(table: str, count_col: str) -> DataFrame:
        activity_date = col(DATE_COLUMNS[table]).alias("activity_date")
        return (
            read_table(spark, data_dir, table)
            .groupBy("account_id", activity_date)
            .agg(count("*").alias(count_col))
        )

    join_keys = ["account_id", "activity_date"]
    return join_using(
        count_daily("store_events", "events"),
        count_daily("music_plays", "plays"),
        join_keys,
        "full",
    )


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union store events, plays and sign-ups into a single activity log."""
    return union_all(
        read_table(spark, data_dir, "store_events").select(
            "event_id", "account_id", "report_date", "event_type"
        ),
        read_table(spark, data_dir, "music_plays").select(
            "play_id", "account_id", "play_date", lit("play")
        ),
        read_table(spark, data_dir, "accounts").select(
            "account_id", "account_id", col("created_at").cast("date"), lit("signup")
        ),
    )


def usage_bundle_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of devices per account for store-only users, music-only users and users of both."""

    def read_device_usage(table: str, service: str) -> DataFrame:
        service_flags = (
            lit(service == name).alias(name) for name in ("store", "music")
        )
        return read_table(spark, data_dir, table).select(
            "account_id", "device_id", *service_flags
        )

    service_aggs = [bool_or(name).alias(name) for name in ("store", "music")]
    accounts = (
        union_all(
            read_device_usage("store_events", "store"),
            read_device_usage("music_plays", "music"),
        )
        .filter(col("account_id").isNotNull())
        .groupBy("account_id", "device_id")
        .agg(*service_aggs)
        .groupBy("account_id")
        .agg(count("device_id").alias("devices"), *service_aggs)
    )
    bundle = (
        when(col("store") & col("music"), "both")
        .when(col("store"), "store")
        .otherwise("music")
    )
    buckets = accounts.groupBy(bundle.alias("bundle"), bucket_sort_key("devices")).agg(
        count("*").alias("accounts"), F.sum("devices").alias("devices")
    )
    share = try_divide("devices", F.sum("devices").over(Window.partitionBy("bundle")))
    return buckets.select(
        "bundle",
        bucket_label(),
        "histogram_sort",
        "accounts",
        "devices",
        share.alias("share"),
    )
