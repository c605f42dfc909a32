"""Salting for joins whose left side is skewed on a few keys.

The left rows of a skewed key are distributed across salt buckets, and its right rows are replicated once per bucket.
Other keys use a single bucket. Sampling only determines which keys are salted and never affects the join result.
For operations that cannot be salted, such as windows, the skewed keys can be split out instead.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallymill.functions.columns import named
from tallymill.parallelism import shuffle_partition_count
from tallymill.workspace import checkpoint_with_metric

# Temporary columns, with random suffixes to avoid collisions with the caller's columns.
SALT, SLICED, MATCHED, _KEY, _SLICES = (
    f"_{name}_{uuid.uuid4().hex[:8]}"
    for name in ("salt", "sliced", "matched", "key", "slices")
)

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SALT_BUCKETS_PER_TASK = 4


def is_broadcast(joined_df: DataFrame) -> bool:
    """Return whether Spark plans a broadcast hash join, which is unaffected by key skew."""
    plan = (
        joined_df.sparkSession.sql("EXPLAIN SELECT * FROM {joined}", joined=joined_df)
        .first()
        .plan
    )
    return re.findall(r"\b(\w+)Join \[", plan)[:1] == ["BroadcastHash"]


def find_skewed_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return each skewed `key` and the number of salt buckets (`slices`) needed to balance it.

    A key is skewed if its row count exceeds the target bucket size, so there are fewer than four skewed keys per
    task regardless of table size. Only the key columns are read.
    """
    counts_df = (
        df.select(key.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=1)
        .groupBy("key")
        .count()
    )
    rows_per_bucket = counts_df.agg(F.sum("count")).scalar() / (
        shuffle_partition_count(df.sparkSession) * _SALT_BUCKETS_PER_TASK
    )
    skewed_df = counts_df.filter(
        (col("count") >= _MIN_SAMPLED_ROWS) & (col("count") > rows_per_bucket)
    )
    return skewed_df.select(
        "key", ceil(col("count") / rows_per_bucket).cast("int").alias("slices")
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows by key into (non-skewed, skewed) DataFrames. No key appears in both."""
    key = struct(*(named(name) for name in keys))
    skewed_df, num_skewed = checkpoint_with_metric(
        find_skewed_keys(df, key).toDF(_KEY, _SLICES), count("*")
    )
    if not num_skewed:
        return df, df.limit(0)
    is_skewed = key == col(_KEY)
    return df.join(broadcast(skewed_df), is_skewed, "anti"), df.join(
        broadcast(skewed_df), is_skewed, "semi"
    )


def salt_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides as an extra join key, and flag replicated right rows in `SLICED`.

    `salt_by` is a left column that varies within a key. It is hashed with the input partition ID so that exact
    duplicates are distributed too. Neither depends on row order, so a retried task assigns the same salts.
    """
    left_key = struct(
        *(
            _cast_to_right_key_type(right, left, key).alias(f"key_{i}")
            for i, key in enumerate(keys)
        )
    )
    right_key = struct(*(named(key).alias(f"key_{i}") for i, key in enumerate(keys)))
    keys_not_null = ~array_contains(array(*(named(key).isNull() for key in keys)), True)
    skewed_df, num_skewed = checkpoint_with_metric(
        find_skewed_keys(left, left_key).toDF(_KEY, _SLICES), count("*")
    )

    def with_bucket_count(df: DataFrame, key: Column) -> DataFrame:
        if not num_skewed:
            return df.withColumn(_SLICES, lit(1))
        joined_df = df.join(broadcast(skewed_df), key == col(_KEY), "left")
        return joined_df.withColumn(_SLICES, coalesce(_SLICES, lit(1))).drop(_KEY)

    num_buckets = col(_SLICES)
    left_salt = (
        pmod(F.hash(named(salt_by), spark_partition_id()), num_buckets)
        if num_skewed
        else lit(0)
    )
    right_salt_cols = {
        SLICED: num_buckets > 1,
        SALT: explode(sequence(lit(0), num_buckets - 1)),
    }
    return (
        with_bucket_count(left, left_key).withColumn(SALT, left_salt).drop(_SLICES),
        with_bucket_count(right, when(keys_not_null, right_key))
        .withColumns(right_salt_cols)
        .drop(_SLICES),
    )


def _cast_to_right_key_type(right: DataFrame, left: DataFrame, key: str) -> Column:
    """Cast a left join key to the right side's type, returning null if the cast fails or changes the value."""
    right_type, left_type = (
        df.select(named(key)).schema[0].dataType for df in (right, left)
    )
    if right_type.simpleString() == left_type.simpleString():
        return named(key)
    return when(
        named(key).try_cast(right_type) == named(key), named(key).try_cast(right_type)
    )
