"""Extract and analyze table definitions (DDL) from console dumps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
)

from tallymill.jobs.tables import read_table
from tallymill.operators.search import BlockMarkers, extract_blocks, count_markers
from tallymill.sources.files import list_files, read_files

# The start of an external table definition in a console dump, and the clause that follows its column list.
DEFINITION_MARKERS = BlockMarkers("| CREATE EXTERNAL TABLE", "| ROW FORMAT SERDE")
SEGMENT_KEY = "`segment_key"

_TABLE_NAME = r"\A[^`]*+`([^`]*+)`"
_COLUMN_LINE = r"[\r\n]\| ++`([^`\r\n]++` {type})"
_BASE_TYPE = "[A-Za-z]++"
_WHOLE_TYPE = r"[A-Za-z]\w*+(?: ?\([^()\r\n]*+\)| ?<[^'|\r\n]*>)?"


def definitions_mentioning(
    spark: SparkSession, data_dir: str, wanted: str = SEGMENT_KEY
) -> DataFrame:
    """Extract every table definition that references the given column."""
    return extract_blocks(
        read_table(spark, data_dir, "script_files"), DEFINITION_MARKERS, wanted
    )


def search_dumps(
    spark: SparkSession,
    root: str,
    search_text: str,
    markers: BlockMarkers = DEFINITION_MARKERS,
) -> DataFrame:
    """Extract the table definitions containing `search_text` from all files under `root`."""
    files = read_files(list_files(spark, root), root)
    return extract_blocks(
        files.withColumn("text", col("content").cast("string")), markers, search_text
    )


def dump_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markers in each dump to detect truncated or unsupported definitions."""
    return count_markers(
        read_table(spark, data_dir, "script_files"), DEFINITION_MARKERS
    )


def tables_mentioning(
    spark: SparkSession, data_dir: str, wanted: str = SEGMENT_KEY
) -> DataFrame:
    """List tables whose DDL references the given column, with their definition count, file count and first path."""
    blocks = extract_named_definitions(
        read_table(spark, data_dir, "script_files"), wanted
    )
    counts_by_file = blocks.groupBy("table_name", "path").count()
    return counts_by_file.groupBy("table_name").agg(
        F.sum("count").alias("definitions"),
        count("*").alias("files"),
        F.min("path").alias("first_path"),
    )


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's columns and base types, with the number of definitions that declare them."""
    columns = _parse_columns(
        extract_named_definitions(read_table(spark, data_dir, "script_files")),
        _extract_column_lines(_BASE_TYPE),
    )
    return columns.groupBy("table_name", "column_name", "column_type").agg(
        count("*").alias("definitions")
    )


def drifting_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: columns that are missing from some of a table's definitions or have conflicting types.

    Type comparison includes lengths and element types but ignores case and spaces. A null sentinel column is added
    to each definition so that the same scan also yields the total number of definitions per table.
    """
    blocks = extract_named_definitions(read_table(spark, data_dir, "script_files"))
    normalized_type = lower(replace("column_type", lit(" ")))
    column_stats = (
        _parse_columns(
            blocks,
            array_append(_extract_column_lines(_WHOLE_TYPE), lit(None).cast("string")),
        )
        .groupBy("table_name", "column_name")
        .agg(
            count_distinct(normalized_type).alias("types"),
            count_distinct("path", "block_no").alias("defined_in"),
        )
        .withColumn(
            "definitions", F.max("defined_in").over(Window.partitionBy("table_name"))
        )
    )
    return column_stats.filter("types > 1 OR defined_in < definitions")


def extract_named_definitions(files: DataFrame, search_text: str = "") -> DataFrame:
    """Extract definitions and parse `table_name` from the first pair of backticks, skipping those without one."""
    blocks = extract_blocks(files, DEFINITION_MARKERS, search_text).filter(
        col("block").rlike(_TABLE_NAME)
    )
    return blocks.withColumn("table_name", regexp_extract("block", _TABLE_NAME, 1))


def _extract_column_lines(type_pattern: str) -> Column:
    return regexp_extract_all("block", lit(_COLUMN_LINE.format(type=type_pattern)))


def _parse_columns(blocks: DataFrame, lines: Column) -> DataFrame:
    parts = split("line", "` ", 2)
    return blocks.withColumn("line", explode(lines)).withColumns(
        {"column_name": parts[0], "column_type": parts[1]}
    )
