"""Shared constants and helpers for the music jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import week_start
from tallymill.operators.joins import join_using

# Minimum duration for a play to qualify as a listen.
MIN_LISTEN_MS = 30_000


def report_week() -> Column:
    """Return the `week_start` column for a play. Report weeks run from Friday to Thursday."""
    return week_start("play_date", "Friday").alias("week_start")


def with_track_column(
    plays: DataFrame, tracks: DataFrame, column: str, spread_by: str
) -> DataFrame:
    """Left-join a track column onto `plays`, with null for unknown tracks. Hot keys are salted to reduce skew."""
    return join_using(
        plays,
        tracks.select("track_id", column),
        "track_id",
        "left",
        spread_by=spread_by,
    )


def royalty_total() -> Column:
    """Sum `royalty` as a fixed-precision decimal so that the type stays stable when totals are re-aggregated."""
    return F.sum("royalty").cast("decimal(22,6)").alias("royalty")
