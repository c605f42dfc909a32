"""Free/busy interval operators for groups of calendars.

The input has one row per slot: a group key, `owner`, `pos`, and `start_time` and `end_time` as HH:MM.
Each slot is a half-open busy interval, [start, end). Slots are pre-aggregated by minute of day before any
window function runs, so window partition size is bounded by the length of a day rather than by group size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    when,
)

from tallymill.functions.dates import format_clock_time, is_clock_time, minute_of_day


def pairwise_earliest(
    slots: DataFrame, key: str, first_owner: str, second_owner: str
) -> DataFrame:
    """Pair two owners' slots by position and return the earlier start and earlier end, compared as strings.

    Unmatched slots are dropped. Uses a single aggregation instead of a self-join.
    """
    owner = col("owner")
    pairs = (
        slots.filter(owner.isin(first_owner, second_owner))
        .groupBy(key, "pos")
        .agg(
            F.min("start_time").alias("start_time"),
            F.min("end_time").alias("end_time"),
            (bool_or(owner == first_owner) & bool_or(owner == second_owner)).alias(
                "paired"
            ),
        )
    )
    return pairs.filter("paired").drop("paired")


def find_common_free_slots(slots: DataFrame, key: str) -> DataFrame:
    """Find the gaps in which all owners are free, between each group's first start and last end."""
    intervals = (
        _valid_slots(slots, key).groupBy(key, "start").agg(F.max("end").alias("end"))
    )
    gaps = intervals.withColumn("busy_until", _previous_max_end(key)).filter(
        col("start") > col("busy_until")
    )
    return gaps.select(
        key,
        format_clock_time("busy_until").alias("free_start"),
        format_clock_time("start").alias("free_end"),
        (col("start") - col("busy_until")).alias("minutes"),
    )


def merge_busy_slots(slots: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent slots into intervals, counting the slots and distinct owners in each.

    An owner is counted once per merged interval, at the slot whose predecessor started before that interval.
    This allows `owner` to be aggregated away before applying a window over the whole group.
    """
    end = F.max("end").alias("end")
    owner_starts = (
        _valid_slots(slots, key)
        .groupBy(key, "owner", "start")
        .agg(end, count("*").alias("slots"))
    )
    previous_start = lag("start", default=-1).over(
        Window.partitionBy(key, "owner").orderBy("start")
    )
    group_starts = (
        owner_starts.withColumn("previous", previous_start)
        .groupBy(key, "start", "previous")
        .agg(end, F.sum("slots").alias("slots"), count("*").alias("owners"))
    )
    is_new_interval = col("start") > coalesce(
        _previous_max_end(key, "previous"), lit(-1)
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("start", "previous")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    labeled = group_starts.withColumn("opening", when(is_new_interval, col("start")))
    labeled = labeled.withColumn("stretch", F.max("opening").over(running_window))
    new_owners = when(col("previous") < col("stretch"), col("owners"))
    merged = labeled.groupBy(key, "stretch").agg(
        end, F.sum("slots").alias("slots"), F.sum(new_owners).alias("owners")
    )
    return merged.select(
        key,
        format_clock_time("stretch").alias("busy_start"),
        format_clock_time("end").alias("busy_end"),
        "slots",
        "owners",
    )


def find_first_free_slot(
    slots: DataFrame, key: str, minutes: int, day_start: str, day_end: str
) -> DataFrame:
    """Find each group's earliest free slot of length `minutes` between `day_start` and `day_end`, or null if none.

    Invalid slots become zero-length intervals at midnight, so their group is retained without blocking any time.
    """
    min_start = minute_of_day(lit(day_start))
    max_end = minute_of_day(lit(day_end))
    start, end = (
        when(col("valid"), col(name)).otherwise(0) for name in ("start", "end")
    )
    intervals = (
        _convert_to_minutes(slots, key)
        .groupBy(key, start.alias("start"))
        .agg(F.max(end).alias("end"))
    )
    gaps = intervals.withColumn(
        "free_from", greatest(_previous_max_end(key), min_start)
    )
    first_gap = F.min(
        when(col("free_from") + minutes <= col("start"), col("free_from"))
    )
    earliest = gaps.groupBy(key).agg(
        coalesce(first_gap, greatest(F.max("end"), min_start)).alias("earliest")
    )
    meeting_start = when(col("earliest") + minutes <= max_end, col("earliest"))
    return earliest.select(
        key,
        format_clock_time(meeting_start).alias("meeting_start"),
        format_clock_time(meeting_start + minutes).alias("meeting_end"),
    )


def _convert_to_minutes(slots: DataFrame, key: str) -> DataFrame:
    start = col("start_time")
    end = col("end_time")
    is_valid = (start < end) & is_clock_time(start) & is_clock_time(end)
    minute_cols = (minute_of_day(start).alias("start"), minute_of_day(end).alias("end"))
    return slots.select(key, "owner", *minute_cols, is_valid.alias("valid"))


def _valid_slots(slots: DataFrame, key: str) -> DataFrame:
    return _convert_to_minutes(slots, key).filter("valid")


def _previous_max_end(key: str, *tie_breakers: str) -> Column:
    """Return the maximum `end` over the group's preceding rows."""
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("start", *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("end").over(preceding_window)
