"""Music report SQL jobs. Their scripts, comment files and argument files are in `scripts`."""

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.sandbox import sandbox, sandbox_table
from tallymill.operators.selection import normalize_column_case
from tallymill.plans.sql_jobs import run_sql_job
from tallymill.sources.workbooks import REPORT_HEADER_ROW, read_workbook
from tallymill.storage import SettingsFile
from tallymill.workspace import work_folder

SCRIPTS = resources.files(__package__) / "scripts"
TABLES = ("music_plays", "tracks", "storefronts")
LABEL_SHEET_SCHEMA = "LABEL_NAME string, WEEK_PLAYS bigint, PRIOR_PLAYS bigint, TOTAL_PLAYS bigint, WEEK_ROYALTY decimal(22,6)"


def run_label_report(
    spark: SparkSession, argument_file: SettingsFile | None, output_path: str
) -> None:
    """Populate the US and worldwide label tables for a run date, then export them as a two-sheet workbook.

    `music_plays`, `tracks` and `storefronts` must be available in the session. Each stage overwrites its previous
    output, so the job is safe to retry after any failure. Both stages use the same timestamp.
    """
    now = datetime.now(UTC)
    run_sql_job(
        spark, "insert", SCRIPTS / "label_report_tables.sql", argument_file, now=now
    )
    comments_file = SCRIPTS / "label_report_comments.txt"
    run_sql_job(
        spark,
        "select",
        SCRIPTS / "label_report_sheets.sql",
        argument_file,
        comments_file,
        output_path,
        now,
    )


def weekly_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the label report for Friday, May 24, 2024, and return the rows from both sheets."""
    output_path = f"{work_folder(spark, 'report')}/label_report.xlsx"
    run_label_report(
        sandbox(spark, data_dir, *TABLES),
        SCRIPTS / "label_report_date.txt",
        output_path,
    )
    sheets = read_workbook(spark, output_path, header_row=REPORT_HEADER_ROW)
    return normalize_column_case(
        sheets.table(LABEL_SHEET_SCHEMA, origin=["sheet"], keep_empty_text=True)
    )


def label_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a period's plays with their record label, then aggregate daily US and worldwide totals per label."""
    session = sandbox(spark, data_dir, *TABLES)
    run_sql_job(
        session, "insert", SCRIPTS / "label_days.sql", SCRIPTS / "label_days_period.txt"
    )
    totals = sandbox_table(spark, session, "label_days")
    return totals.select(
        "scope", "play_date", "label_name", "plays", "listeners", "royalty"
    )


def listening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plays per genre and per market to a workbook, and return its cells."""
    output_path = f"{work_folder(spark, 'report')}/listening_report.xlsx"
    argument_file = SCRIPTS / "listening_report_date.txt"
    comments_file = SCRIPTS / "listening_report_comments.txt"
    session = sandbox(spark, data_dir, *TABLES)
    run_sql_job(
        session,
        "select",
        SCRIPTS / "listening_report.sql",
        argument_file,
        comments_file,
        output_path,
    )
    return (
        read_workbook(spark, output_path, header_row=REPORT_HEADER_ROW)
        .grid()
        .drop("path")
    )
