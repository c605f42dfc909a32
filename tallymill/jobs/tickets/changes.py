"""Build ticket change history (SCD Type 2) from duplicated, out-of-order tracker records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallymill.functions.text import lower_ascii
from tallymill.jobs.tables import read_table
from tallymill.jobs.tickets.fields import (
    CLOSED,
    VERIFY,
    assignees,
    business_group,
    person,
)
from tallymill.operators.counts import latest_per_key
from tallymill.operators.timeline import with_adjacent_value
from tallymill.workspace import checkpoint, store, work_folder

_TRACKED = ("state", "owner", "resolved_by", "event")


def write_history(tickets: DataFrame, output_dir: str) -> DataFrame:
    """Write one row per change to a ticket's state, assignees or group, with its validity period.

    Rows with the same id and timestamp are deduplicated by keeping the one that sorts last on the tracked columns.
    Names are stored unwrapped. A ticket is `reopened` when it moves from a finished state to an unfinished one.
    """
    deduplicated = latest_per_key(tickets, ["id", "modified_at"], _TRACKED)
    cleaned_columns = (
        lower_ascii("state"),
        person("owner"),
        person("resolved_by"),
        business_group(),
    )
    version = struct(
        *(column.alias(name) for column, name in zip(cleaned_columns, _TRACKED))
    )
    versions = checkpoint(
        deduplicated.select(
            "id", col("modified_at").alias("valid_from"), version.alias("version")
        )
    )

    with_previous = with_adjacent_value(
        versions, "id", "valid_from", "version", "previous"
    )
    was_finished, is_finished = (
        col(f"{name}.state").isin(VERIFY, CLOSED) for name in ("previous", "version")
    )
    is_reopened = (was_finished & ~is_finished).eqNullSafe(True).alias("reopened")
    is_change = ~col("version").eqNullSafe(col("previous"))
    changes = checkpoint(
        with_previous.filter(is_change).select(
            "id", "valid_from", "version.*", is_reopened
        )
    )

    periods = with_adjacent_value(
        changes, "id", "valid_from", "valid_from", "valid_to", following=True
    )
    name_columns = (
        col("event").alias("Event"),
        assignees(wrapped=False).alias("Assignee"),
    )
    return store(
        periods.select(
            "id", "valid_from", "valid_to", "state", "reopened", *name_columns
        ),
        output_dir,
    )


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history of all tickets to a table, and return it."""
    return write_history(
        read_table(spark, data_dir, "tickets"), work_folder(spark, "history")
    )
