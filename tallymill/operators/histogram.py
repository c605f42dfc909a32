"""Histograms with one bucket per integer in a range and a catch-all bucket for all other values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    first,
    format_number,
    get,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column

Buckets = tuple[int, int]

DEFAULT_BUCKETS: Buckets = (1, 10)


def bucket_sort_key(value: ColumnOrName, buckets: Buckets = DEFAULT_BUCKETS) -> Column:
    """Return `histogram_sort`: the value if it is an integer within the range, otherwise the upper bound plus 2.

    The catch-all bucket therefore also includes values below the range, fractional values and nulls.
    """
    low, high = buckets
    if low > high:
        raise ValueError(f"the bucket range {low} to {high} is empty")
    value = as_column(value)
    is_integer_in_range = value.between(low, high) & (value % 1 == 0)
    return (
        when(is_integer_in_range, value.try_cast("int"))
        .otherwise(high + 2)
        .alias("histogram_sort")
    )


def bucket_label(buckets: Buckets = DEFAULT_BUCKETS) -> Column:
    """Return the `histogram` label for `histogram_sort`. For the range 1 to 10, the catch-all label is `11+`."""
    sort_key = col("histogram_sort")
    high = buckets[1]
    return (
        when(sort_key <= high, sort_key.cast("string"))
        .otherwise(f"{high + 1}+")
        .alias("histogram")
    )


def histogram(
    df: DataFrame,
    column: str,
    aggregation: str = "count",
    buckets: Buckets = DEFAULT_BUCKETS,
    keep_sort_key: bool = False,
    with_share: bool = True,
) -> DataFrame:
    """Bucket a column by value and apply the named Spark aggregate to each bucket, sorted by bucket.

    The output columns are `histogram`, `histogram_sort` (if `keep_sort_key`), `<aggregation>(<column>)` and
    `%` (if `with_share`), which is the `share` from `bucket_shares`. Empty buckets are omitted.
    """
    output_col = f"{aggregation}({column})"
    if with_share:
        agg_df = bucket_shares(df, column, [aggregation], buckets)
        metrics = [col("bucket_value").alias(output_col), col("share").alias("%")]
    else:
        agg_expr = call_function(aggregation, col(column)).alias("bucket_value")
        agg_df = df.groupBy(bucket_sort_key(column, buckets)).agg(agg_expr)
        metrics = [col("bucket_value").alias(output_col)]
    result = agg_df.select(bucket_label(buckets), "histogram_sort", *metrics).orderBy(
        "histogram_sort"
    )
    return result if keep_sort_key else result.drop("histogram_sort")


def bucket_shares(
    df: DataFrame,
    column: str,
    aggregations: Sequence[str],
    buckets: Buckets = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return `bucket_value` and its `share` of the grand total for each aggregation and bucket.

    The share is a fraction formatted to three decimal places, or null when the grand total is 0. A rollup computes
    buckets and grand totals in one scan. The list then collected into a single row is bounded by the bucket range.
    """
    bucketed = df.select(bucket_sort_key(column, buckets), col(column).alias("value"))
    agg_values = array(*(call_function(name, col("value")) for name in aggregations))
    rollup_df = bucketed.rollup("histogram_sort").agg(agg_values.alias("values"))
    is_grand_total = col("histogram_sort").isNull()
    with_totals = rollup_df.agg(
        collect_list(when(~is_grand_total, struct("histogram_sort", "values"))).alias(
            "buckets"
        ),
        first(when(is_grand_total, col("values")), ignorenulls=True).alias("wholes"),
    ).select("wholes", inline("buckets"))
    metrics = with_totals.select(
        "*", posexplode("values").alias("index", "bucket_value")
    )
    ratio = try_divide(
        col("bucket_value").cast("double"), get("wholes", "index").cast("double")
    )
    return metrics.select(
        get(lit(list(aggregations)), "index").alias("aggregation"),
        bucket_label(buckets),
        "histogram_sort",
        "bucket_value",
        format_number(ratio, 3).alias("share"),
    )
