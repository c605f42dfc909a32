"""Ad hoc SQL queries over temporary views."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

# Preview row limits: the default, and the cap applied when "all" is requested.
PREVIEW_ROWS = 10
ALL_ROWS = 99_999


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views, replacing existing views with the same names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def query(
    spark: SparkSession, sql: str, views: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run Spark SQL after registering any given DataFrames as temporary views."""
    register_views(views or {})
    return spark.sql(sql)


def preview(
    spark: SparkSession, sql: str, limit: int | Literal["all"] = PREVIEW_ROWS
) -> DataFrame:
    """Return a query's first rows. For a sorted query, Spark keeps only the top N rows of each partition."""
    return spark.sql(sql).limit(ALL_ROWS if limit == "all" else limit)


def show(
    spark: SparkSession, sql: str, limit: int | Literal["all"] = PREVIEW_ROWS
) -> None:
    """Print a query's first rows without truncating values."""
    spark.sql(sql).show(ALL_ROWS if limit == "all" else limit, truncate=False)
