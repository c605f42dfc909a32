"""Preprocess raw events into a cleaned, deduplicated dataset partitioned by local date."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, unix_date, when

from tallymill.functions.dates import epoch_to_local, local_day
from tallymill.functions.text import strip_newlines
from tallymill.jobs.tables import SCHEMAS, read_table
from tallymill.operators.joins import join_using
from tallymill.sources.datasets import Dataset, append_new, read_days
from tallymill.workspace import work_folder

PUBLISHED = "published"
LATENCY_DAYS = 3

_SCHEMA = f"{SCHEMAS['store_events']}, market string, status string, local_date date"


@dataclass(frozen=True)
class Preprocessed:
    """Output datasets: `published` events partitioned by local date, and rejected (`set_aside`) by delivery date."""

    published: Dataset
    set_aside: Dataset

    @classmethod
    def at(cls, base_dir: str) -> "Preprocessed":
        """Define both datasets under `base_dir`."""
        published = Dataset(f"{base_dir}/published", "local_date", _SCHEMA)
        return cls(published, Dataset(f"{base_dir}/set_aside", "report_date", _SCHEMA))


def preprocess(
    events: DataFrame,
    storefronts: DataFrame,
    target: Preprocessed,
    first: date | None = None,
    last: date | None = None,
    latency_days: int = LATENCY_DAYS,
) -> None:
    """Load events delivered from `first` to `last`, adding the market and stripping newlines from search terms.

    An event that arrived at most `latency_days` after its local date is appended to that date's published partition.
    Other events are rejected with a `status` of `too_late`, `clock_ahead` or `no_time`. The load is idempotent:
    rerunning it, even after a failure, creates no duplicates.
    """
    if first:
        events = events.filter(col("report_date") >= first)
    if last:
        events = events.filter(col("report_date") <= last)
    lag_days = unix_date("report_date") - local_day("event_ms", "tz_offset_min")
    status = (
        when(lag_days.isNull(), "no_time")
        .when(lag_days < 0, "clock_ahead")
        .when(lag_days > latency_days, "too_late")
    )
    derived_columns = {
        "status": status.otherwise(PUBLISHED),
        "local_date": epoch_to_local("event_ms", offset_minutes="tz_offset_min").cast(
            "date"
        ),
        "search_term": strip_newlines("search_term"),
    }
    markets = storefronts.select("storefront_id", "market")
    cleaned_df = join_using(
        events.withColumns(derived_columns),
        markets,
        "storefront_id",
        "left",
        spread_by="event_id",
    )
    append_new(
        cleaned_df.filter(col("status") == PUBLISHED), target.published, "event_id"
    )
    append_new(
        cleaned_df.filter(col("status") != PUBLISHED), target.set_aside, "event_id"
    )


def preprocessed_events(
    spark: SparkSession, data_dir: str, second_run_from: date = date(2024, 3, 15)
) -> DataFrame:
    """Preprocess all events in two incremental runs and return each event with its status."""
    events, storefronts = (
        read_table(spark, data_dir, name) for name in ("store_events", "storefronts")
    )
    target = Preprocessed.at(work_folder(spark, "preprocessed"))
    preprocess(events, storefronts, target, last=second_run_from - timedelta(days=1))
    preprocess(events, storefronts, target, first=second_run_from)
    output_df = read_days(spark, target.published).unionByName(
        read_days(spark, target.set_aside)
    )
    columns = (
        "event_id",
        "status",
        "local_date",
        "report_date",
        "account_id",
        "market",
        "search_term",
    )
    return output_df.select(
        *columns, array_size("impressions").alias("impression_count")
    )
