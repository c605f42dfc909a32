"""Row-level extracts of the store events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.dates import DATE_TIME_FORMAT, NO_OFFSET, epoch_to_local
from tallymill.jobs.tables import read_table
from tallymill.operators.joins import join_using, left_join
from tallymill.operators.ordering import order_by, with_row_number
from tallymill.operators.selection import filter_in
from tallymill.plans.etl import run_steps

MAIN_TAB_CLICKS = {
    "event_type": "click",
    "tab": ["home", "games", "what's new", ""],
    "tz_offset_min": [480, 420, 360, 300, 0, -60, -330],
}


def main_tab_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to clicks on the main tabs from the main time zones."""
    clicks = filter_in(read_table(spark, data_dir, "store_events"), MAIN_TAB_CLICKS)
    return clicks.select(
        "event_id", "report_date", "account_id", "tab", "tz_offset_min"
    )


def unattributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select downloads and purchases with a null account, device or storefront, using a SQL predicate."""
    null_key_predicate = (
        "account_id IS NULL OR device_id IS NULL OR storefront_id IS NULL"
    )
    steps = [
        {
            "op": "filter",
            "where": f"(event_type IN ('download', 'buy')) AND ({null_key_predicate})",
        },
        {
            "op": "select",
            "columns": [
                "event_id",
                "account_id",
                "device_id",
                "storefront_id",
                "event_type",
            ],
        },
    ]
    return run_steps(
        spark, steps, inputs={"events": read_table(spark, data_dir, "store_events")}
    ).current


def events_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its account's plan and home storefront, if the account has at least one device.

    Shared accounts and signed-out users heavily skew the join key, so their rows are salted.
    """
    events = read_table(spark, data_dir, "store_events").select(
        "event_id", "account_id", "storefront_id"
    )
    join_condition = (col("df1.account_id") == col("df2.account_id")) & (
        col("df2.device_count") > 0
    )
    accounts = read_table(spark, data_dir, "accounts")
    return left_join(
        events, accounts, join_condition, busy_key="account_id", spread_by="event_id"
    ).select(
        "event_id",
        "df1.account_id",
        col("df1.storefront_id").alias("event_storefront_id"),
        "plan",
        col("df2.storefront_id").alias("home_storefront_id"),
    )


def events_of_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose account also played music on the same device."""
    join_keys = ["account_id", "device_id"]
    events = (
        read_table(spark, data_dir, "store_events")
        .select(*join_keys, "event_id", "report_date")
        .dropna(subset=join_keys)
    )
    return join_using(
        events,
        read_table(spark, data_dir, "music_plays"),
        join_keys,
        "semi",
        spread_by="event_id",
    )


def events_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all events in descending timestamp order, nulls last."""
    events = read_table(spark, data_dir, "store_events").select(
        "event_id", "event_ms", "account_id"
    )
    return with_row_number(order_by(events, "event_ms", "DESC", then_by=["event_id"]))


def event_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's local date, local time and UTC time as strings."""
    return read_table(spark, data_dir, "store_events").select(
        "event_id",
        epoch_to_local("event_ms", offset_minutes="tz_offset_min").alias("local_date"),
        epoch_to_local("event_ms", DATE_TIME_FORMAT, "tz_offset_min").alias(
            "local_time"
        ),
        epoch_to_local("event_ms", DATE_TIME_FORMAT, NO_OFFSET).alias("utc_time"),
    )
