"""Date-partitioned Parquet datasets and a registry for looking them up by name.

Partition dates are collected on the driver, since their number is bounded by the calendar. Data rows never are.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.operators.joins import join_using
from tallymill.operators.selection import union_all
from tallymill.session import create_local_dataframe
from tallymill.workspace import store, temporary_folder

Days = Iterable[date | str]
Combine = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Dataset:
    """The location and partition layout of a dataset.

    Partitions are stored at `<path>/<date_column>=<day>`; without `date_column` the dataset is unpartitioned.
    `subfolder` restricts reads to one subpartition of each day, such as `spilled=false`. An explicit `schema` skips
    schema inference and allows the dataset to be read while it is still empty.
    """

    path: str
    date_column: str | None = None
    schema: StructType | str | None = None
    subfolder: str = ""
    title: str = ""
    description: str = ""
    retention: str = ""

    def folder(self, day: date) -> str:
        """Return the partition path for a day."""
        return (
            f"{self.path.rstrip('/')}/{self.date_column}={day}/{self.subfolder}".rstrip(
                "/"
            )
        )

    @property
    def merge_note(self) -> str:
        """The path of the journal file that records a pending merge. Spark's readers ignore it."""
        return f"{self.path.rstrip('/')}/_merge.json"


def day_range(first: date | str, last: date | str) -> list[date]:
    """List the days from `first` to `last`, inclusive. A reversed range is empty."""
    first, last = _as_date(first), _as_date(last)
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def list_stored_days(
    spark: SparkSession, dataset: Dataset, among: Days | None = None
) -> list[date]:
    """Return the sorted dates of partitions that contain data, optionally restricted to those in `among`."""
    prefix = f"{dataset.date_column}="
    partition_values = (
        name.removeprefix(prefix)
        for name in storage.list_child_names(spark, dataset.path)
        if name.startswith(prefix)
    )
    days = {
        date.fromisoformat(value) for value in partition_values if value[:1].isdigit()
    }
    if among is not None:
        days &= set(map(_as_date, among))
    return sorted(day for day in days if _list_data_files(spark, dataset, day))


def read_days(
    spark: SparkSession, dataset: Dataset, days: Days | None = None
) -> DataFrame:
    """Read some or all date partitions, including the date column, in one scan that lists only their directories.

    Duplicate days and missing partitions are ignored. An unpartitioned dataset is read in full.
    """
    reader = spark.read.schema(dataset.schema) if dataset.schema else spark.read
    if dataset.date_column is None:
        return reader.parquet(dataset.path)
    stored_days = list_stored_days(spark, dataset, days)
    if stored_days:
        return reader.option("basePath", dataset.path).parquet(
            *map(dataset.folder, stored_days)
        )
    if dataset.schema:
        return reader.parquet()
    latest_days = list_stored_days(spark, dataset)[-1:]
    if not latest_days:
        raise FileNotFoundError(
            f"{dataset.path} has no daily folder and no declared schema"
        )
    return read_days(spark, dataset, latest_days).limit(0)


def load_range(
    spark: SparkSession,
    dataset: Dataset,
    days: Days,
    where: Column | str | None = None,
    columns: Sequence[str] | None = None,
    append_day: bool = True,
) -> DataFrame:
    """Read partitions that must all exist, filter rows, select columns, and optionally append the date as a string."""
    requested_days = set(map(_as_date, days))
    missing_days = sorted(
        requested_days.difference(list_stored_days(spark, dataset, requested_days))
    )
    if missing_days:
        raise FileNotFoundError(
            f"{dataset.path} has no folder for {', '.join(map(str, missing_days))}"
        )
    df = read_days(spark, dataset, requested_days)
    if where is not None:
        df = df.filter(where)
    date_column = dataset.date_column
    selected_df = df.select(
        *(columns or ["*"]), col(date_column).cast("string").alias("_day")
    ).drop(date_column)
    return (
        selected_df.withColumnRenamed("_day", date_column)
        if append_day
        else selected_df.drop("_day")
    )


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct values of a date column."""
    days = [day for (day,) in df.select(column).distinct().collect()]
    if None in days:
        raise ValueError(f"rows with a null {column} belong to no daily folder")
    return sorted(days)


def write_days(
    df: DataFrame,
    dataset: Dataset,
    mode: str = "errorifexists",
    then_by: str | None = None,
) -> None:
    """Write rows partitioned by date, and optionally subpartitioned by the `then_by` column.

    In `overwrite` mode, only partitions that receive rows are replaced. Rebalancing produces one file for a small
    partition and lets Spark split a skewed partition across many tasks.
    """
    if dataset.subfolder:
        raise ValueError("a dataset that is narrowed to a subfolder can only be read")
    if dataset.date_column is None:
        df.write.parquet(dataset.path, mode)
        return
    partition_columns = (
        [dataset.date_column, then_by] if then_by else [dataset.date_column]
    )
    writer = df.hint("rebalance", *partition_columns).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(dataset.path, mode, partitionBy=partition_columns)


def replace_days(df: DataFrame, dataset: Dataset, days: Days) -> None:
    """Overwrite only the partitions for `days` with their rows from `df`, clearing any that have no rows.

    `df` is evaluated once. A partition whose file names are unchanged after the write received no rows. It is
    cleared by an overwrite that produces no data files, and is then treated as a missing partition.
    """
    spark = df.sparkSession
    date_column = dataset.date_column
    days = sorted(set(map(_as_date, days)))
    replacement_df = df.filter(col(date_column).isin(days))
    previous_files = {day: _list_data_files(spark, dataset, day) for day in days}
    write_days(replacement_df, dataset, "overwrite")
    for day, file_names in previous_files.items():
        if file_names and file_names == _list_data_files(spark, dataset, day):
            empty_writer = replacement_df.limit(0).write.option(
                "partitionOverwriteMode", "static"
            )
            empty_writer.parquet(
                dataset.folder(day), "overwrite", partitionBy=date_column
            )


def append_new(df: DataFrame, dataset: Dataset, key: str) -> None:
    """Idempotently append rows whose key is not already in the target partitions.

    Rows sharing a key must be identical and are deduplicated. Existing keys are read only for the dates in `df`.
    """
    spark = df.sparkSession
    new_df = df.dropDuplicates([key])
    if storage.exists(spark, dataset.path):
        if days := list_stored_days(
            spark, dataset, collect_distinct_days(df, dataset.date_column)
        ):
            new_df = new_df.join(read_days(spark, dataset, days), key, "anti")
    write_days(new_df, dataset, "append")


def merge_rows(
    updates_df: DataFrame, dataset: Dataset, keys: Sequence[str], combine: Combine
) -> None:
    """Upsert rows into a dataset that has one row per key, rewriting only the affected partitions.

    `combine(existing_df, updates_df)` returns the new contents of those partitions. If the date is not part of the
    key, a row can move between partitions, so the key columns of the other partitions are scanned to locate it.

    Spark replaces partitions one at a time, so the merged rows are first staged in the shared directory and recorded
    in the dataset's merge journal. If the application fails mid-commit, the next merge completes it without data loss.
    """
    spark = updates_df.sparkSession
    date_column = dataset.date_column
    _commit_pending_merge(spark, dataset)
    stored_days = list_stored_days(spark, dataset)
    if not stored_days:
        write_days(combine(updates_df.limit(0), updates_df), dataset, "overwrite")
        return
    with temporary_folder(spark, "merge") as staging_dir:
        updates_df = store(updates_df, f"{staging_dir}/arrivals")
        affected_days = collect_distinct_days(updates_df, date_column)
        if date_column not in keys and (
            other_days := set(stored_days).difference(affected_days)
        ):
            matched_df = join_using(
                read_days(spark, dataset, other_days), updates_df, keys, "semi"
            )
            affected_days += collect_distinct_days(matched_df, date_column)
        merged_df = store(
            combine(read_days(spark, dataset, affected_days), updates_df),
            f"{staging_dir}/merged",
        )
        journal = {
            "rows": f"{staging_dir}/merged",
            "schema": merged_df.schema.jsonValue(),
            "days": list(map(str, affected_days)),
        }
        storage.write_text(spark, dataset.merge_note, json.dumps(journal))
        _commit_pending_merge(spark, dataset)


def _commit_pending_merge(spark: SparkSession, dataset: Dataset) -> None:
    """Replace the partitions listed in the merge journal, if any, then clear the journal. Idempotent."""
    journal_uri = storage.qualify(spark, dataset.merge_note)
    if storage.exists(spark, journal_uri) and (
        journal_json := storage.read_settings(journal_uri)
    ):
        journal = json.loads(journal_json)
        staged_df = spark.read.schema(StructType.fromJson(journal["schema"])).parquet(
            journal["rows"]
        )
        replace_days(staged_df, dataset, journal["days"])
        storage.write_text(spark, journal_uri, "")


class Registry:
    """A catalog of a team's datasets, keyed by name."""

    def __init__(self, datasets: Mapping[str, Dataset]):
        self._datasets = dict(datasets)

    @classmethod
    def from_file(cls, source: storage.SettingsFile) -> "Registry":
        """Read a JSON object that maps each name to the fields of a `Dataset`."""
        return cls(
            {
                name: Dataset(**fields)
                for name, fields in json.loads(storage.read_settings(source)).items()
            }
        )

    def __getitem__(self, name: str) -> Dataset:
        if name not in self._datasets:
            raise KeyError(
                f"unknown dataset {name!r}; registered are {', '.join(sorted(self._datasets))}"
            )
        return self._datasets[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._datasets)

    def load(
        self, spark: SparkSession, name: str, days: Days | None = None
    ) -> DataFrame:
        """Load a dataset without its date partition column, skipping missing partitions."""
        dataset = self[name]
        df = read_days(spark, dataset, days)
        return df.drop(dataset.date_column) if dataset.date_column else df

    def describe(self, spark: SparkSession) -> DataFrame:
        """List the registered datasets."""
        rows = [
            (name, d.title, d.retention, d.description, d.path)
            for name, d in self._datasets.items()
        ]
        schema = "dataset string, title string, retention string, description string, path string"
        return create_local_dataframe(spark, rows, schema)

    def inventory(self, spark: SparkSession) -> DataFrame:
        """Count rows and data files per dataset and partition without reading any data columns."""
        file_stats_dfs = []
        for name, dataset in self._datasets.items():
            partition_date = (
                col(dataset.date_column) if dataset.date_column else lit(None)
            )
            group_keys = (
                lit(name).alias("dataset"),
                partition_date.cast("date").alias("partition_date"),
                "_metadata.file_path",
            )
            file_stats_dfs.append(
                read_days(spark, dataset).groupBy(*group_keys).count()
            )
        by_partition = union_all(*file_stats_dfs).groupBy("dataset", "partition_date")
        return by_partition.agg(
            F.sum("count").alias("row_count"), count("*").alias("file_count")
        )


def _list_data_files(spark: SparkSession, dataset: Dataset, day: date) -> set[str]:
    """Return the entry names in a partition directory, excluding hidden and metadata files that Spark ignores."""
    return {
        name
        for name in storage.list_child_names(spark, dataset.folder(day))
        if not name.startswith(("_", "."))
    }


def _as_date(day: date | str) -> date:
    return (
        date.fromisoformat(day)
        if isinstance(day, str)
        else date(day.year, day.month, day.day)
    )
