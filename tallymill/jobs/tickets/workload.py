"""Workload metrics on the latest version of each ticket. Tracker records can be duplicated and out of order."""

from datetime import date, timedelta

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    nullif,
    percentile,
    trunc,
    when,
)

from tallymill.jobs.tables import SCHEMAS, read_table
from tallymill.jobs.tickets.fields import (
    CLOSED,
    VERIFY,
    business_group,
    day_of,
    in_state,
    person,
)
from tallymill.jobs.tickets.weekly import REPORT_DAY
from tallymill.operators.classify import predict_labels
from tallymill.operators.counts import latest_per_key
from tallymill.operators.timeline import count_open_per_day
from tallymill.sources.datasets import Dataset, read_days
from tallymill.streaming.inbox import Inbox, create_stateful_session
from tallymill.streaming.sinks import upsert
from tallymill.workspace import checkpoint


def backlog_by_day(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY, months: int = 6
) -> DataFrame:
    """Count open tickets per component and day over the trailing months."""
    tickets = _read_latest_tickets(spark, data_dir, "state", "component", "created_at")
    finished_on = when(in_state(VERIFY, CLOSED), day_of("modified_at"))
    start_date = as_of - relativedelta(months=months) + timedelta(days=1)
    backlog = count_open_per_day(
        tickets, "component", day_of("created_at"), finished_on, start_date, as_of
    )
    return backlog.toDF("component", "backlog_date", "open_tickets")


def turnaround_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished tickets per owner and priority, with their mean and exact median turnaround in days.

    The median is computed from pre-aggregated duration counts to avoid buffering all of a high-volume owner's tickets.
    """
    finished_tickets = _read_latest_tickets(
        spark, data_dir, "state", "created_at", "owner", "priority"
    ).filter(in_state(VERIFY, CLOSED))
    turnaround_days = datediff(day_of("modified_at"), day_of("created_at"))
    duration_counts = finished_tickets.groupBy(
        person("owner").alias("owner_name"), "priority", turnaround_days.alias("days")
    ).count()
    return duration_counts.groupBy("owner_name", "priority").agg(
        F.sum("count").alias("tickets"),
        (F.sum(col("days") * col("count")) / F.sum("count")).alias("mean_days"),
        percentile("days", 0.5, col("count")).alias("median_days"),
    )


def suggested_groups(
    spark: SparkSession, data_dir: str, training_cutoff: date = date(2023, 11, 1)
) -> DataFrame:
    """Predict a business group for new and unlabelled tickets, training on the titles of older, labelled ones."""
    known_group = nullif(business_group(), lit(""))
    is_training_example = known_group.isNotNull() & (
        day_of("created_at") < training_cutoff
    )
    tickets = checkpoint(
        _read_latest_tickets(spark, data_dir, "created_at", "title", "event").select(
            "id",
            "title",
            known_group.alias("known_group"),
            is_training_example.alias("is_example"),
        )
    )
    tickets_to_score = tickets.filter(~col("is_example"))
    predictions = predict_labels(
        tickets.filter("is_example"), tickets_to_score, "id", "title", "known_group"
    )
    return tickets_to_score.select("id", "known_group").join(
        predictions.toDF("id", "predicted_group"), "id"
    )


def upsert_ticket_states(spark: SparkSession, inbox: Inbox, path: str) -> DataFrame:
    """Upsert the available tracker records into the current-state table, and return that table.

    The table is partitioned by creation month, so a batch of recent tickets rewrites only recent partitions.
    """
    version_columns = ("modified_at", "state", "component", "priority")
    schema = "id bigint, modified_at timestamp_ntz, state string, component string, priority int, fetches bigint"
    target = Dataset(path, "created_month", f"{schema}, created_month date")
    ticket_stream = inbox.read(create_stateful_session(spark), SCHEMAS["tickets"])
    created_month = trunc(F.min(day_of("created_at")), "month").alias("created_month")
    latest = latest_per_key(
        ticket_stream,
        ["id"],
        version_columns,
        count("*").alias("fetches"),
        created_month,
    )
    inbox.drain(upsert(latest, target, "id"))
    return read_days(spark, target).select("id", *version_columns, "fetches")


def _read_latest_tickets(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the most recently modified row per ticket, using `columns` to break ties deterministically."""
    return latest_per_key(
        read_table(spark, data_dir, "tickets"), ["id"], ["modified_at", *columns]
    )
