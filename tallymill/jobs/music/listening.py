"""Listener activity and play duration metrics."""

from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from tallymill.functions.dates import floor_div
from tallymill.jobs.music.plays import MIN_LISTEN_MS, with_track_column
from tallymill.jobs.tables import read_table
from tallymill.operators.counts import count_by_month
from tallymill.operators.histogram import histogram
from tallymill.plans.views import query
from tallymill.sources.scratch import Scratch
from tallymill.storage import read_settings
from tallymill.workspace import work_folder

SCRIPTS = resources.files(__package__) / "scripts"

# 2^14 HyperLogLog registers give a standard error of 0.8%. Quantiles have a relative rank error of at most 1/10,000.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def play_minutes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of play duration in whole minutes, with buckets from 0 to 5 plus overflow."""
    minutes = read_table(spark, data_dir, "music_plays").select(
        floor_div("play_ms", 60_000).alias("minutes")
    )
    counts = histogram(
        minutes, "minutes", "count", (0, 5), keep_sort_key=True, with_share=False
    )
    return counts.withColumnRenamed("count(minutes)", "bucket_count")


def royalty_plays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays with a royalty by month of the year."""
    return count_by_month(
        read_table(spark, data_dir, "music_plays"), "play_date", "royalty", "plays"
    )


def heavy_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc SQL query to find accounts that listen more than the average listener in their market."""
    views = {
        name: read_table(spark, data_dir, name)
        for name in ("music_plays", "accounts", "storefronts")
    }
    return query(spark, read_settings(SCRIPTS / "heavy_listeners.sql"), views)


def summarize_listeners(plays: DataFrame) -> DataFrame:
    """Return the play count, distinct track count and latest play date for each account."""
    return plays.groupBy("account_id").agg(
        count("*").alias("plays"),
        count_distinct("track_id").alias("tracks"),
        F.max("play_date").alias("last_played"),
    )


def scratch_listener_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of all plays to a scratch table, overwrite it using only qualifying listens, and return it.

    A final write of the original summary with `fail_if_exists` verifies the protection against accidental overwrites.
    """
    scratch = Scratch(work_folder(spark, "scratch"))
    table_name = "listener_summary"
    plays = read_table(spark, data_dir, "music_plays")
    scratch.write(summarize_listeners(plays), table_name)
    scratch.write(
        summarize_listeners(plays.filter(col("play_ms") >= MIN_LISTEN_MS)), table_name
    )
    try:
        scratch.write(summarize_listeners(plays), table_name, fail_if_exists=True)
    except AnalysisException:
        return scratch.read(spark, table_name)
    raise RuntimeError(
        f"the scratch table {table_name} was replaced although it was guarded"
    )


def approx_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's distinct listeners by month, and overall by merging the monthly HyperLogLog sketches."""
    plays = read_table(spark, data_dir, "music_plays").filter(
        col("account_id").isNotNull()
    )
    monthly_sketches = (
        with_track_column(
            plays,
            read_table(spark, data_dir, "tracks"),
            "label_name",
            spread_by="account_id",
        )
        .groupBy("label_name", trunc("play_date", "month").alias("month"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("account_id", SKETCH_BITS).alias("sketch"),
        )
    )
    periods = monthly_sketches.withColumn(
        "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
    )
    return periods.groupBy("label_name", "period").agg(
        F.sum("plays").alias("plays"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
    )


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th and 95th percentiles of play duration by genre."""
    percentiles = (25, 50, 95)
    plays = read_table(spark, data_dir, "music_plays").filter(col("play_ms") >= 0)
    quantiles = percentile_approx(
        "play_ms", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    genre_stats = (
        with_track_column(
            plays, read_table(spark, data_dir, "tracks"), "genre", spread_by="play_ms"
        )
        .groupBy("genre")
        .agg(count("*").alias("plays"), quantiles.alias("quantiles"))
    )
    return genre_stats.select(
        "genre",
        "plays",
        *(col("quantiles")[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
    )
