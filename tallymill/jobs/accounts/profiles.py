"""Metrics and exports from the accounts table."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.dates import parse_iso_date
from tallymill.functions.text import zero_pad
from tallymill.jobs.sandbox import sandbox, sandbox_table
from tallymill.jobs.tables import read_table
from tallymill.operators.histogram import bucket_shares
from tallymill.operators.selection import normalize_column_case, select_existing
from tallymill.operators.timeline import expand_days
from tallymill.plans.scripts import StatementFailed, run_script
from tallymill.sources.delimited import read_export, write_csv
from tallymill.workspace import work_folder

SCRIPTS = resources.files(__package__) / "scripts"

EXPORT_COLUMNS = (
    "account_id",
    "display_name",
    "branch_code",
    "device_count",
    "balance",
    "created_at",
    "note",
)

# Columns that billing extracts from each source; a source may have only a subset.
BILLING_COLUMNS = ("balance", "currency", "plan", "display_name", "account_id")


def trial_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each account's trial period into one row per day. Malformed or reversed dates produce no rows."""
    accounts = read_table(spark, data_dir, "accounts")
    days = expand_days(
        accounts,
        parse_iso_date("trial_start"),
        parse_iso_date("trial_end"),
        "trial_day",
    )
    return days.select("account_id", "trial_day")


def device_count_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device-count bucket's sum, mean and max, and their ratios to the same metrics for all accounts."""
    shares = bucket_shares(
        read_table(spark, data_dir, "accounts"), "device_count", ["sum", "avg", "max"]
    )
    return shares.select(
        "aggregation", "histogram", col("bucket_value").cast("double"), "share"
    )


def padded_branch_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the leading zeros of branch codes that are shorter than four characters."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select(
        "account_id", "branch_code", zero_pad("branch_code").alias("padded_code")
    )


def billing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the billing columns that exist in the accounts table."""
    return select_existing(read_table(spark, data_dir, "accounts"), BILLING_COLUMNS)


def billing_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing extract with uppercase column names for reporting."""
    return normalize_column_case(billing_extract(spark, data_dir), upper=True)


def exported_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export accounts as TSV and read the files back as a downstream consumer would."""
    accounts = read_table(spark, data_dir, "accounts").select(*EXPORT_COLUMNS)
    path = work_folder(spark, "export")
    write_csv(accounts, path, sep="\t")
    return read_export(spark, path, accounts.schema, sep="\t")


def script_failure_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script that is expected to fail at its fourth statement and return the rows loaded before the failure."""
    session = sandbox(spark, data_dir, "accounts")
    try:
        run_script(session, SCRIPTS / "plan_balances_drill.sql")
    except StatementFailed as error:
        if error.statement.label != "statement 4":
            raise
    return sandbox_table(spark, session, "plan_balances")
