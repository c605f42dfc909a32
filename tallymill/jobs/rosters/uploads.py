"""Data quality checks on uploaded workbooks, for follow-up with their submitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    nullif,
    sha2,
    struct,
    substring_index,
    when,
)

from tallymill.jobs.rosters.providers import SHEET, TEXT_COLUMNS
from tallymill.jobs.tables import read_for_parsing
from tallymill.operators.joins import join_using
from tallymill.sources.workbooks import unpack
from tallymill.workspace import checkpoint


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and usage counts of every column across all rosters."""
    return (
        unpack(read_for_parsing(spark, data_dir, "workbooks"), SHEET)
        .columns()
        .drop("position")
    )


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's parse status, row count and missing code columns.

    `copy_of` is the path of the earliest byte-identical upload, or null for that earliest upload itself.
    """
    uploads = read_for_parsing(spark, data_dir, "workbooks")
    file_hashes = checkpoint(
        uploads.select("path", "uploaded_at", sha2("content", 256).alias("digest"))
    )
    originals = file_hashes.groupBy("digest").agg(
        F.min(struct("uploaded_at", "path"))["path"].alias("original")
    )
    with_originals = join_using(file_hashes, originals, "digest", spread_by="path")

    is_readable = col("problem").isNull()
    missing_columns = array_except(lit(list(TEXT_COLUMNS)), coalesce("header", array()))
    return with_originals.join(unpack(uploads, SHEET).summary(), "path", "left").select(
        "path",
        when(is_readable, "ok")
        .otherwise(substring_index("problem", ":", 1))
        .alias("status"),
        coalesce("data_rows", lit(0)).alias("data_rows"),
        when(is_readable, array_join(missing_columns, ",")).alias("missing_columns"),
        nullif("original", "path").alias("copy_of"),
    )
