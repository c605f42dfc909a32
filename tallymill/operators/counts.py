"""Count and reduce-by-key operators. Each uses partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, struct

from tallymill.functions.columns import named


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key into a `count` column. Null keys form their own group."""
    return df.groupBy(*keys).count()


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame of the column's distinct values, including null."""
    return df.select(column).distinct()


def count_by_category(
    df: DataFrame, category_col: str, value_col: str, output_col: str = "count"
) -> DataFrame:
    """Count non-null values per category, excluding rows with a null category."""
    return (
        df.filter(col(category_col).isNotNull())
        .groupBy(category_col)
        .agg(count(value_col).alias(output_col))
    )


def count_by_month(
    df: DataFrame, date_col: str, value_col: str, output_col: str = "count"
) -> DataFrame:
    """Count non-null values per calendar month (1 to 12), aggregated across years."""
    month_df = df.select(
        month(date_col).alias("month"), col(value_col).alias("counted")
    )
    return count_by_category(month_df, "month", "counted", output_col)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key with the `order_cols` of its latest row, plus `extra_aggs` computed over all its rows.

    The latest row is the maximum by `order_cols`, compared in order with nulls lowest. Using an aggregate instead
    of a window reduces a heavily skewed key to one row per task before the shuffle.
    """
    agg_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_latest"), *extra_aggs
    )
    return agg_df.select(
        *keys, "_latest.*", *map(named, agg_df.columns[len(keys) + 1 :])
    )
