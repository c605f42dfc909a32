"""Table lineage and impact analysis based on keyword matching in SQL load scripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

from tallymill.jobs.tables import read_for_parsing
from tallymill.operators.graph import find_reachable_nodes


def extract_statement_tables(files: DataFrame) -> DataFrame:
    """Extract the `target` (INSERT INTO) and `sources` (FROM or JOIN) of each statement in the .sql files.

    String literals and comments are treated as code, so the analysis errs on the side of false positives.
    """
    normalized_sql = lower(regexp_replace("text", "[^A-Za-z0-9_.;]++", " "))
    statements = files.filter(col("path").endswith(".sql")).select(
        "path", explode(split(normalized_sql, ";")).alias("piece")
    )
    return statements.select(
        "path",
        get(regexp_extract_all("piece", lit("(?<![^ ])insert into ([^ ]++)")), 0).alias(
            "target"
        ),
        regexp_extract_all("piece", lit("(?<![^ ])(?:from|join) (?=([^ ]++))")).alias(
            "sources"
        ),
    )


def extract_table_lineage(files: DataFrame) -> DataFrame:
    """Return a (`source`, `target`) lineage edge for each table read by a load statement."""
    return (
        extract_statement_tables(files)
        .select(explode("sources").alias("source"), "target")
        .dropna()
    )


def impacted_tables(
    spark: SparkSession, data_dir: str, table: str = "core.segment_dim"
) -> DataFrame:
    """Find all tables downstream of `table`, with their distance (`hops`) and upstream table (`via`)."""
    lineage_edges = extract_table_lineage(
        read_for_parsing(spark, data_dir, "script_files")
    )
    return find_reachable_nodes(lineage_edges, table).withColumnRenamed(
        "node", "table_name"
    )
