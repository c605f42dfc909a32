"""Sorting, row numbering and ranking without moving a whole DataFrame or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tallymill.operators.joins import join_using
from tallymill.workspace import checkpoint, materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def order_by(
    df: DataFrame, column: str, direction: str = "asc", then_by: Sequence[str] = ()
) -> DataFrame:
    """Sort globally: descending with nulls last if `direction` is `desc` (case-insensitive), otherwise ascending.

    The input partition ID is the final tie-breaker, which lets Spark split a skewed value across tasks.
    """
    sort_key = desc(column) if direction.lower() == "desc" else asc(column)
    return df.orderBy(sort_key, *then_by, spark_partition_id())


def with_row_number(sorted_df: DataFrame, output_col: str = "position") -> DataFrame:
    """Prepend a 1-based row number column to a sorted DataFrame.

    Rows are numbered within each partition. Only partition sizes are collected to the driver to compute offsets.
    """
    numbered = materialize(
        sorted_df.select(monotonically_increasing_id().alias(output_col), "*"), "sorted"
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return numbered.withColumn(
        output_col, partition_offset + col(output_col) % (1 << _ROW_BITS)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def rank_items(
    items: DataFrame,
    scores: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    score_col: str,
) -> DataFrame:
    """Compute the rank (`place`) of a few `items` per group, by score descending and then item ascending.

    The rank is the count of rows ordered at or before the item, which avoids sorting any group. `scores` must
    have one row per group and item and is scanned more than once. Items without a score are omitted.
    """
    join_keys = [*group_cols, item_col]
    item_scores = scores.join(items.select(*join_keys), join_keys, "semi")
    targets = checkpoint(
        item_scores.select(
            *group_cols, col(item_col).alias("_item"), col(score_col).alias("_score")
        )
    )
    joined = join_using(scores, targets, group_cols, spread_by=item_col)
    tie_break_condition = (col(score_col) == col("_score")) & (
        col(item_col) <= col("_item")
    )
    return (
        joined.filter((col(score_col) > col("_score")) | tie_break_condition)
        .groupBy(*group_cols, col("_item").alias(item_col))
        .agg(count("*").cast("int").alias("place"))
    )
