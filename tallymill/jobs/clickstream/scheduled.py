"""SQL jobs over store events. The SQL scripts and argument files are in `scripts`."""

from datetime import UTC, date, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.jobs.sandbox import sandbox, sandbox_table
from tallymill.jobs.tables import read_table
from tallymill.operators.selection import union_all
from tallymill.plans.arguments import read_arguments
from tallymill.plans.backfill import BackfillFailed, run_backfill
from tallymill.plans.results import SavedResult, save_results
from tallymill.plans.scripts import Statement, run_sql
from tallymill.plans.views import register_views
from tallymill.sources.datasets import collect_distinct_days
from tallymill.storage import SettingsFile, read_settings
from tallymill.workspace import work_folder

SCRIPTS = resources.files(__package__) / "scripts"


class SimulatedInterruption(Exception):
    """Raised to simulate a failure during a backfill."""


def event_counts_as_of(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = datetime(2024, 3, 26, 6, 30, tzinfo=UTC),
) -> DataFrame:
    """Count events by type in two runs: one with an argument file's cutoff date and tab, one as of `now`'s date."""
    register_views({"store_events": read_table(spark, data_dir, "store_events")})

    def count_events(
        run_name: str, script: str, argument_file: SettingsFile
    ) -> DataFrame:
        counts = run_sql(
            spark, read_settings(SCRIPTS / script), read_arguments(argument_file, now)
        )
        return counts.select(lit(run_name).alias("run_name"), "*")

    return union_all(
        count_events("given", "tab_event_counts.sql", SCRIPTS / "tab_event_counts.txt"),
        count_events("default", "event_counts.sql", "NA"),
    )


def event_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script of four event aggregations, save each result as a table, and return their union."""

    def read_result(result: SavedResult) -> DataFrame:
        statement = result.statement
        df = spark.read.schema(result.rows.schema).parquet(result.folder)
        label = lit(statement.label if statement.is_labelled else None).cast("string")
        return df.select(
            lit(statement.number).alias("statement_no"), label.alias("label"), "*"
        )

    session = sandbox(spark, data_dir, "store_events", "storefronts")
    results = save_results(
        session, SCRIPTS / "event_breakdowns.sql", work_folder(spark, "results")
    )
    return union_all(*map(read_result, results))


def backfill_restart_drill(
    spark: SparkSession, data_dir: str, stop_on: date = date(2024, 3, 7)
) -> DataFrame:
    """Test recovery by interrupting the weekly backfill between a run's detail and summary loads, then restarting it.

    Returns the weekly summary, with `before_stop` flagging the rows written by the first attempt.
    """
    session = sandbox(spark, data_dir, "store_events")
    backfill_args = (
        session,
        SCRIPTS / "weekly_events.sql",
        SCRIPTS / "weekly_events.txt",
        "weekly",
    )
    progress_dir = work_folder(spark, "progress")

    def inject_failure(run_date: date, statement: Statement) -> None:
        if (run_date, statement.label) == (stop_on, "summary"):
            raise SimulatedInterruption("stopped for the drill")

    try:
        run_backfill(
            *backfill_args, progress_folder=progress_dir, before_each=inject_failure
        )
    except BackfillFailed as exc:
        if not isinstance(exc.__cause__, SimulatedInterruption):
            raise
    completed_dates = collect_distinct_days(
        session.table("weekly_event_summary"), "run_date"
    )
    run_backfill(*backfill_args, progress_folder=progress_dir)
    return sandbox_table(spark, session, "weekly_event_summary").select(
        "run_date",
        "event_type",
        "events",
        "accounts",
        col("run_date").isin(completed_dates).alias("before_stop"),
    )
