"""ETL and profiling jobs for the CSV feeds.

The jobs defined in `configs` read from `in/purchases` and `in/members` and write under `out`, all relative to a
base directory.
"""

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import StructType

from tallymill.functions.columns import named
from tallymill.jobs.tables import read_for_parsing
from tallymill.operators.selection import union_all
from tallymill.plans.etl import run_etl
from tallymill.sources.delimited import OK, Paths, load_csv_inputs, parse_records
from tallymill.workspace import work_folder

CONFIGS = resources.files(__package__) / "configs"

# The schema consumers use to read each job's output, regardless of the types inferred from a given day's input.
OUTPUT_COLUMNS = {
    "sales_per_tier": "tier string, product string, count bigint",
    "monthly_revenue": "country string, month string, purchases bigint, buyers bigint, revenue double",
    "purchase_extract": (
        "member_id bigint, purchase_id bigint, amount double, memo string, member_name string, tier string"
    ),
}

PURCHASE_SCHEMA = (
    "purchase_id bigint, member_id bigint, country string, product string, quantity int, amount decimal(12,2), "
    "gift boolean, purchased_on date, memo string"
)


def run_configured_job(spark: SparkSession, job_name: str, base_dir: str) -> DataFrame:
    """Run a configured ETL job and return the rows it wrote."""
    return run_etl(spark, CONFIGS / f"{job_name}.json", base_dir).saved_rows(
        OUTPUT_COLUMNS[job_name]
    )


def profile_feeds(spark: SparkSession, feeds: Mapping[str, Paths]) -> DataFrame:
    """Load each feed as a separate table and report each column's inferred type, row count and non-null count."""
    profiles = []
    for feed, df in load_csv_inputs(spark, feeds).items():
        column_stats = (
            struct(
                lit(feed).alias("feed"),
                lit(position).alias("position"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                count(named(field.name)).alias("non_null"),
            )
            for position, field in enumerate(df.schema, start=1)
        )
        profiles.append(df.select(inline(array(*column_stats))))
    return union_all(*profiles)


def load_purchases(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse purchase lines, keeping their `path` and `line_no`, and write all records in a single pass.

    Valid records go to the `outcome=loaded` partition under `output_dir`. Invalid records are quarantined in
    `outcome=set_aside` with their raw `line` and the rejection reason in `status`. Returns both partitions.
    """
    records = parse_records(
        lines.select("path", "line_no", "line"),
        "line",
        StructType.fromDDL(PURCHASE_SCHEMA),
    )
    is_valid = col("status") == OK
    outcome = when(is_valid, "loaded").otherwise("set_aside")
    records = records.withColumns(
        {"line": when(~is_valid, col("line")), "outcome": outcome}
    )
    records.write.parquet(output_dir, partitionBy="outcome")
    return lines.sparkSession.read.schema(records.schema).parquet(output_dir)


def typed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchase lines using the declared schema and return each record with its parse status."""
    is_record = (
        (col("feed") == "purchases") & (col("line_no") > 1) & (col("line") != "")
    )
    lines = read_for_parsing(spark, data_dir, "csv_lines").filter(is_record)
    purchases = load_purchases(lines, work_folder(spark, "purchases"))
    return purchases.drop("line", "country", "product", "outcome")
