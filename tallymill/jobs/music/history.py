"""Backfills and batch loads of play totals. The SQL scripts and argument files are in `scripts`."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tallymill.jobs.music.plays import royalty_total
from tallymill.jobs.sandbox import empty_sandbox, sandbox, sandbox_table
from tallymill.jobs.tables import read_table
from tallymill.plans.backfill import backfill_in_one_pass, read_run_dates, run_backfill
from tallymill.plans.scripts import read_script, run_in_batches
from tallymill.plans.views import register_views
from tallymill.sources.datasets import Dataset, Registry, read_days
from tallymill.storage import SettingsFile
from tallymill.workspace import work_folder

SCRIPTS = resources.files(__package__) / "scripts"
PERIOD_FILE = SCRIPTS / "backfill_period.txt"
METRIC_COLUMNS = ("plays", "listeners", "royalty")
PARALLEL_RUNS = 8

# Maps each step to its target table and grouping column. Each script is named after its target table.
BACKFILLS = {
    "daily": ("daily_storefront_totals", "storefront_id"),
    "weekly": ("weekly_label_totals", "label_name"),
    "monthly": ("monthly_genre_totals", "genre"),
}


def rebuild_totals(
    spark: SparkSession,
    registry: Registry,
    step: str,
    period: SettingsFile = PERIOD_FILE,
) -> DataFrame:
    """Backfill the `daily` storefront, `weekly` label or `monthly` genre totals from registered datasets.

    Each dataset is exposed to the script as an unfiltered view, regardless of the number of runs. For
    date-partitioned datasets, partition pruning limits each run to the partitions matching its predicates.
    """
    table, group_col = BACKFILLS[step]
    session = empty_sandbox(spark)
    register_views({name: read_days(session, registry[name]) for name in registry})
    run_backfill(session, SCRIPTS / f"{table}.sql", period, step, PARALLEL_RUNS)
    return sandbox_table(spark, session, table).select(
        "run_date", group_col, *METRIC_COLUMNS
    )


def weekly_storefront_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each storefront's weekly totals in a single pass over the plays."""

    def aggregate_plays(plays: DataFrame) -> DataFrame:
        return plays.groupBy("run_date", "storefront_id").agg(
            count("*").alias("plays"),
            count_distinct("account_id").alias("listeners"),
            royalty_total(),
        )

    schema = "run_date date, storefront_id bigint, plays bigint, listeners bigint, royalty decimal(22,6)"
    target = Dataset(work_folder(spark, "totals"), "run_date", schema)
    plays = read_table(spark, data_dir, "music_plays")
    backfill_in_one_pass(
        plays,
        "play_date",
        read_run_dates(PERIOD_FILE, "weekly"),
        "weekly",
        aggregate_plays,
        target,
    )
    return read_days(spark, target).select("run_date", "storefront_id", *METRIC_COLUMNS)


def monthly_track_totals(
    spark: SparkSession, data_dir: str, batch_size: int = 2
) -> DataFrame:
    """Load each track's totals with one insert per month, submitted in batches."""
    session = sandbox(spark, data_dir, "music_plays")
    create_statement, *insert_statements = read_script(
        SCRIPTS / "monthly_track_totals.sql"
    )
    session.sql(create_statement.sql)
    run_in_batches(session, insert_statements, batch_size)
    return sandbox_table(spark, session, "monthly_track_totals")
