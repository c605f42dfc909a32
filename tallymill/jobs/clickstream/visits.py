"""Sessionize each account's events into visits, across daily partitions, with a 30-minute inactivity timeout."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, greatest, least, lit

from tallymill.functions.dates import local_day
from tallymill.jobs.tables import read_table
from tallymill.operators.timeline import sessionize
from tallymill.sources.datasets import Dataset, read_days, write_days
from tallymill.workspace import work_folder

VISIT_GAP_MS = 30 * 60 * 1000
VISIT_SCHEMA = "account_id bigint, start_ms bigint, end_ms bigint, events bigint, buys bigint, visit_date date, spills boolean"


def account_visits(
    spark: SparkSession, data_dir: str, gap_ms: int = VISIT_GAP_MS
) -> DataFrame:
    """Sessionize each account's deduplicated events into visits and flag visits that cross midnight UTC."""
    events = read_table(spark, data_dir, "store_events")
    deduped_df = events.select(
        "event_id", "account_id", "event_ms", (col("event_type") == "buy").alias("buy")
    ).distinct()
    return sessionize(
        deduped_df,
        "account_id",
        "event_ms",
        gap_ms,
        {"events": lit(True), "buys": col("buy")},
    ).select(
        "account_id",
        col("start").alias("start_ms"),
        col("end").alias("end_ms"),
        "events",
        "buys",
        (local_day("start") != local_day("end")).alias("spills"),
    )


def write_visits(visits: DataFrame, path: str) -> Dataset:
    """Write all visits, partitioned as `visit_date=<UTC day>/spills=<true or false>`.

    Partition dates outside the years 1 to 9999 are clamped to that range.
    """
    dataset = Dataset(path, "visit_date", VISIT_SCHEMA)
    min_day, max_day = (
        lit((bound - date(1970, 1, 1)).days) for bound in (date.min, date.max)
    )
    epoch_day = least(greatest(local_day("start_ms"), min_day), max_day)
    write_days(
        visits.withColumn("visit_date", date_from_unix_date(epoch_day)),
        dataset,
        then_by="spills",
    )
    return dataset


def same_day_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all visits, then return the same-day visits by reading only the `spills=false` subpartitions."""
    dataset = write_visits(
        account_visits(spark, data_dir), work_folder(spark, "visits")
    )
    return read_days(spark, replace(dataset, subfolder="spills=false")).drop("spills")
