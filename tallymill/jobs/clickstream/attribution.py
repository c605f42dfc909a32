"""Last-touch attribution of downloads and purchases to searches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    last,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from tallymill.functions.dates import floor_div
from tallymill.jobs.tables import read_table
from tallymill.operators.skew import split_skewed_keys
from tallymill.parallelism import shuffle_partition_count
from tallymill.workspace import checkpoint

ATTRIBUTION_WINDOW_MS = 30 * 60 * 1000

_DEVICE_KEYS = ["account_id", "device_id"]
_CONVERSIONS = {"downloads": "download", "buys": "buy"}


def search_attribution(
    spark: SparkSession, data_dir: str, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Count searches and their attributed downloads and purchases per search term.

    Events are deduplicated. Each conversion is attributed to the latest search on the same account and device at
    most `window_ms` earlier, with ties broken by the highest event id. Events with a null account, device or
    timestamp are excluded.
    """
    events = read_table(spark, data_dir, "store_events").dropna(
        subset=[*_DEVICE_KEYS, "event_ms"]
    )
    funnel_events = events.filter(
        col("event_type").isin("search", *_CONVERSIONS.values())
    )
    projected = funnel_events.select(
        "event_id", *_DEVICE_KEYS, "event_ms", "event_type", "search_term"
    )
    unskewed, skewed = split_skewed_keys(projected, _DEVICE_KEYS)
    unskewed_terms, unskewed_conversions = _credit_by_device(unskewed, window_ms)
    skewed_terms, skewed_conversions = _attribute_by_time_slice(skewed, window_ms)

    searches = unskewed_terms.unionByName(skewed_terms).withColumn("searches", lit(1))
    sums = (F.sum(name).alias(name) for name in _CONVERSIONS)
    per_search = (
        unskewed_conversions.unionByName(skewed_conversions)
        .groupBy("event_id", "search_term")
        .agg(*sums)
    )
    converted_searches = per_search.drop("event_id").withColumn(
        "converted_searches", lit(1)
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("searches", "converted_searches", *_CONVERSIONS)
    )
    return (
        searches.unionByName(converted_searches, allowMissingColumns=True)
        .groupBy("search_term")
        .agg(*totals)
    )


def _credit_by_device(events: DataFrame, window_ms: int) -> tuple[DataFrame, DataFrame]:
    """Return the term of each search, and the conversions keyed by their attributed search's id and term.

    Deduplication and attribution share a single shuffle and sort. Each device's events must fit in one task.
    """
    type_col = col("event_type")
    sort_keys = [
        "event_ms",
        type_col != "search",
        "event_id",
        "search_term",
        "event_type",
    ]
    device_window = Window.partitionBy(*_DEVICE_KEYS).orderBy(*sort_keys)
    # Skew detection assumes this partition count, and coalescing partitions would make each sort larger.
    partitioned = events.repartition(
        shuffle_partition_count(events.sparkSession), *_DEVICE_KEYS
    )
    # Sort before building the `search` struct so the sort does not carry a second copy of its fields.
    sorted_events = partitioned.sortWithinPartitions(*_DEVICE_KEYS, *sort_keys)
    with_last_search = sorted_events.withColumns(
        {
            "search": last(_search_struct(), ignorenulls=True).over(device_window),
            "is_copy": row_number().over(device_window) > rank().over(device_window),
        }
    )
    eligible = with_last_search.filter(
        ~col("is_copy")
        & ((type_col == "search") | _within_attribution_window(window_ms))
    )
    deduped = checkpoint(
        eligible.select("search.event_id", "search.search_term", "event_type")
    )
    counts = (
        (type_col == event_type).cast("bigint").alias(name)
        for name, event_type in _CONVERSIONS.items()
    )
    return _select_search_terms(deduped), deduped.filter(type_col != "search").select(
        "event_id", "search_term", *counts
    )


def _attribute_by_time_slice(
    events: DataFrame, window_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Attribute conversions like `_credit_by_device`, using three shuffles to handle arbitrarily skewed devices.

    Each device's events are aggregated to one row per timestamp and partitioned into time slices the length of the
    attribution window. Searches are replicated into the next slice, so each slice can be sorted independently and
    a skewed device is distributed across many tasks.
    """
    type_col = col("event_type")
    deduped = checkpoint(events.distinct())
    per_timestamp = deduped.groupBy(*_DEVICE_KEYS, "event_ms").agg(
        F.max(_search_struct()).alias("search"),
        *(
            count_if(type_col == event_type).alias(name)
            for name, event_type in _CONVERSIONS.items()
        ),
    )
    replicated = per_timestamp.withColumn(
        "ahead", explode(sequence(lit(0), col("search").isNotNull().cast("int")))
    )
    slice_window = Window.partitionBy(
        *_DEVICE_KEYS, floor_div("event_ms", window_ms + 1) + col("ahead")
    ).orderBy("event_ms")
    with_last_search = replicated.withColumn(
        "search", last("search", ignorenulls=True).over(slice_window)
    )
    attributed = with_last_search.filter(
        _within_attribution_window(window_ms)
        & (col("ahead") == 0)
        & (col("downloads") + col("buys") > 0)
    )
    return _select_search_terms(deduped), attributed.select(
        "search.event_id", "search.search_term", *_CONVERSIONS
    )


def _search_struct() -> Column:
    return when(
        col("event_type") == "search", struct("event_id", "event_ms", "search_term")
    )


def _within_attribution_window(window_ms: int) -> Column:
    return try_subtract("event_ms", "search.event_ms") <= window_ms


def _select_search_terms(events: DataFrame) -> DataFrame:
    return events.filter(col("event_type") == "search").select("search_term")
