"""Time series operators: date range expansion, gap detection, daily open counts, sessionization and lag/lead.

Rows are pre-aggregated to one per key and day, or per key and time bucket, before a window is applied. Window
partition size is then bounded by the time span, regardless of how many rows a key has.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    try_subtract,
    unix_date,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.dates import floor_div
from tallymill.workspace import checkpoint

_DAYS_PER_CHUNK = 4096


def expand_days(
    df: DataFrame, start_col: ColumnOrName, end_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode each row into one row per day from `start_col` to `end_col`, inclusive.

    Ranges that are reversed or have a null bound produce no rows. Expansion is chunked, so a range spanning
    thousands of years never becomes a single huge array.
    """
    ranges_df = df.withColumns(
        {"_first": unix_date(start_col), "_last": unix_date(end_col)}
    )
    chunk_starts = when(
        col("_first") <= col("_last"), sequence("_first", "_last", lit(_DAYS_PER_CHUNK))
    )
    days = sequence("_chunk", least(col("_chunk") + (_DAYS_PER_CHUNK - 1), "_last"))
    expanded_df = ranges_df.withColumn("_chunk", explode(chunk_starts)).withColumn(
        "_day", explode(days)
    )
    return expanded_df.withColumn(output_col, date_from_unix_date("_day")).drop(
        "_first", "_last", "_chunk", "_day"
    )


def find_missing_days(
    observed_df: DataFrame, expected_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Find ranges of consecutive missing days for each key in `expected_df`, within the date range of `observed_df`."""
    days_df = checkpoint(
        observed_df.select(key, unix_date(date_col).alias("day")).distinct()
    )
    min_day, max_day = (
        lit(bound).cast("int")
        for bound in days_df.agg(F.min("day"), F.max("day")).first()
    )
    sentinel_df = expected_df.select(key, (max_day + 1).alias("day"))
    timeline_df = days_df.join(expected_df, key, "semi").union(sentinel_df)
    gap_start = coalesce(
        lag("day").over(Window.partitionBy(key).orderBy("day")) + 1, min_day
    )
    gaps_df = timeline_df.withColumn("gap_start", gap_start).filter(
        col("gap_start") < col("day")
    )
    return gaps_df.select(
        key,
        date_from_unix_date("gap_start").alias("first_day"),
        date_from_unix_date(col("day") - 1).alias("last_day"),
        (col("day") - col("gap_start")).alias("days"),
    )


def count_open_per_day(
    df: DataFrame,
    key: str,
    opened_col: ColumnOrName,
    closed_col: ColumnOrName,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the number of `open` intervals per key for each `day` from `start_date` to `end_date`, inclusive.

    An interval runs from `opened_col` (inclusive) to `closed_col` (exclusive), or indefinitely if that is null.
    Counts are a running sum of +1 and -1 deltas at the bounds, so cost does not depend on interval length.
    """
    num_days = (end_date - start_date).days + 1
    if num_days < 1:
        raise ValueError(f"the period from {start_date} to {end_date} is empty")
    start = least(
        greatest(datediff(opened_col, lit(start_date)), lit(0)), lit(num_days)
    )
    end = greatest(least(datediff(closed_col, lit(start_date)), lit(num_days)), start)
    delta = as_column(opened_col).isNotNull().cast("int")
    zero = lit(0)
    deltas_df = df.select(
        key,
        stack(lit(3), zero, zero, start, delta, end, -delta).alias("offset", "step"),
    )
    daily_df = deltas_df.groupBy(key, "offset").agg(F.sum("step").alias("step"))

    window = Window.partitionBy(key).orderBy("offset")
    open_counts_df = daily_df.select(
        key,
        F.sum("step").over(window).alias("open"),
        date_add(lit(start_date), "offset").alias("since"),
        date_add(
            lit(start_date), lead("offset", default=num_days).over(window) - 1
        ).alias("until"),
    )
    return expand_days(open_counts_df, "since", "until", "day").select(
        key, "day", "open"
    )


def sessionize(
    events_df: DataFrame,
    key: str,
    time_col: str,
    gap: int,
    counters: Mapping[str, Column],
) -> DataFrame:
    """Group each key's events into sessions separated by more than `gap` of inactivity.

    `time_col` is an integer in the same unit as `gap`. Each session has a `start`, an `end` and a count of matching
    events for each condition in `counters`. Events in the same time bucket of width `gap` always share a session,
    so only the buckets need sorting.
    """
    buckets_df = (
        events_df.dropna(subset=[key, time_col])
        .groupBy(key, floor_div(time_col, gap).alias("slice"))
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            *(count_if(condition).alias(name) for name, condition in counters.items()),
        )
    )
    window = Window.partitionBy(key).orderBy("start")
    idle_time = try_subtract("start", lag("end").over(window))
    numbered_df = buckets_df.withColumn("opens", coalesce(idle_time > gap, lit(True)))
    numbered_df = numbered_df.withColumn("session", count_if("opens").over(window))
    sessions_df = numbered_df.groupBy(key, "session").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in counters),
    )
    return sessions_df.drop("session")


def with_adjacent_value(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add `output_col` as the lag of `value_col` per key, ordered by `time_col`, or the lead if `following` is set.

    The three input columns must be non-null, and timestamps must be unique per key. Rows are sorted within each day,
    and only each day's boundary value is sorted across days. The input is scanned twice.
    """
    direction, last_by = (desc, min_by) if following else (asc, max_by)
    dated_df = df.withColumn("_day", col(time_col).cast("date"))
    daily_df = dated_df.groupBy(key, "_day").agg(
        last_by(value_col, time_col).alias("_carried")
    )
    lagged_df = daily_df.withColumn(
        "_carried",
        lag("_carried").over(Window.partitionBy(key).orderBy(direction("_day"))),
    )
    intraday_lag = lag(value_col).over(
        Window.partitionBy(key, "_day").orderBy(direction(time_col))
    )
    joined_df = dated_df.join(lagged_df, [key, "_day"])
    return joined_df.select(
        *df.columns, coalesce(intraday_lag, "_carried").alias(output_col)
    )
