"""Meeting scheduling. Each `match_id` identifies a group of participants and their busy slots for one day."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.tables import read_table
from tallymill.operators.intervals import (
    find_common_free_slots,
    find_first_free_slot,
    merge_busy_slots,
    pairwise_earliest,
)


def earliest_slot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the slots of `a` and `b` pairwise, taking the earlier start and the earlier end."""
    return pairwise_earliest(
        read_table(spark, data_dir, "calendar_slots"), "match_id", "a", "b"
    )


def free_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which all participants in a group are free."""
    return find_common_free_slots(
        read_table(spark, data_dir, "calendar_slots"), "match_id"
    )


def busy_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent busy intervals within each group."""
    return merge_busy_slots(read_table(spark, data_dir, "calendar_slots"), "match_id")


def proposed_meetings(
    spark: SparkSession,
    data_dir: str,
    minutes: int = 30,
    opens: str = "09:00",
    closes: str = "18:00",
) -> DataFrame:
    """Find each group's earliest available meeting slot within working hours."""
    return find_first_free_slot(
        read_table(spark, data_dir, "calendar_slots"),
        "match_id",
        minutes,
        opens,
        closes,
    )
