"""Schemas and readers for the input tables, each stored as `<data_dir>/<table_name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.parallelism import repartition_if_needed
from tallymill.sources.datasets import Dataset

SCHEMAS = {
    "store_events": (
        "event_id bigint, report_date date, event_ms bigint, tz_offset_min int, account_id bigint, device_id string, "
        "storefront_id bigint, event_type string, tab string, search_term string, impressions array<string>"
    ),
    "music_plays": (
        "play_id bigint, play_date date, account_id bigint, device_id string, storefront_id bigint, track_id bigint, "
        "play_ms int, royalty decimal(12,6), loaded_at timestamp_ntz"
    ),
    "accounts": (
        "account_id bigint, display_name string, storefront_id bigint, plan string, branch_code string, "
        "device_count int, balance decimal(12,2), trial_start string, trial_end string, created_at timestamp_ntz, "
        "note string"
    ),
    "tracks": "track_id bigint, title string, label_name string, genre string, duration_ms int, released_on date",
    "storefronts": "storefront_id bigint, country_code string, storefront_name string, market string, opened_on date",
    "csv_lines": "path string, line_no bigint, feed string, line string",
    "workbooks": "path string, uploaded_at timestamp_ntz, content binary",
    "tickets": (
        "id bigint, title string, component string, state string, created_at timestamp_ntz, "
        "modified_at timestamp_ntz, priority int, event string, owner string, resolved_by string"
    ),
    "script_files": "path string, text string",
    "file_manifest": "entry_no bigint, path string",
    "replace_rules": "line_no bigint, line string",
    "calendar_slots": "match_id bigint, owner string, pos int, start_time string, end_time string",
}
DATE_COLUMNS = {"store_events": "report_date", "music_plays": "play_date"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning as needed so even unsplittable files use all cores."""
    return repartition_if_needed(read_table(spark, data_dir, table_name))


def dataset_at(path: str, table_name: str) -> Dataset:
    """Return a `Dataset` for an input table at `path`, partitioned by day if it is listed in `DATE_COLUMNS`."""
    return Dataset(path, DATE_COLUMNS.get(table_name), SCHEMAS[table_name])
