"""Entry point for scheduled SQL jobs, dispatched by job type."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallymill.plans.arguments import NO_FILE_VALUES, read_arguments
from tallymill.plans.backfill import run_backfill
from tallymill.plans.reports import run_report
from tallymill.plans.scripts import run_script
from tallymill.storage import SettingsFile

# Maps each backfill job type passed by the scheduler to its date interval.
BACKFILL_STEPS = {
    "historical_load_daily": "daily",
    "historical_load_weekly": "weekly",
    "historical_load_monthly": "monthly",
}
JOB_TYPES = ("insert", "select", *BACKFILL_STEPS)


def run_sql_job(
    spark: SparkSession,
    job_type: str,
    script: SettingsFile,
    argument_file: SettingsFile | None = None,
    comment_file: SettingsFile | None = None,
    output: str | None = None,
    now: datetime | None = None,
    parallel: int = 1,
    progress_folder: str | None = None,
) -> None:
    """Run a SQL script as the given job type.

    `insert` runs it once. `select` runs it once and writes the query results to the workbook at `output`. The
    `historical_load` types run it once per period, passing `parallel` and `progress_folder` to `run_backfill`.
    """
    if job_type == "insert":
        run_script(spark, script, read_arguments(argument_file, now))
    elif job_type == "select":
        if not output:
            raise ValueError("a select job needs an output file")
        run_report(
            spark, script, comment_file, read_arguments(argument_file, now), output
        )
    elif job_type in BACKFILL_STEPS:
        if argument_file in NO_FILE_VALUES:
            raise ValueError(
                "a backfill needs an argument file with a start date and an end date"
            )
        run_backfill(
            spark,
            script,
            argument_file,
            BACKFILL_STEPS[job_type],
            parallel,
            progress_folder,
        )
    else:
        raise ValueError(
            f"unknown job type {job_type!r}; use one of {', '.join(JOB_TYPES)}"
        )
