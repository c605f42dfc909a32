"""Stratified sharding: shards have equal row counts and preserve the source distribution of the full table.

Rows are shuffled by a seeded hash and ranked within their source. Row `r` of a source with `n` rows gets the
fractional rank `(r + phase) / n`, which spreads each source evenly over the unit interval. After sorting by
fractional rank, any contiguous range of rows contains each source in proportion, so the shards are equal-sized
ranges of the sorted table. The seeded phase offset prevents small sources from clustering at the same fractions.

Only DataFrame functions are used, and no task processes an entire source: see `_rank_within_groups`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tallymill.functions.columns import named
from tallymill.llm.rowwise import exclude_names
from tallymill.parallelism import shuffle_partition_count

_BUCKETS_PER_TASK = 16
_PHASES = 1 << 20


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` (its position in the shard), both zero-based and contiguous.

    Shard sizes differ by at most one row. The result depends on the seed, `source_col` and the `identity` columns,
    not on partitioning. Null is treated as a regular source or identity value. Rows with the same identity are
    ranked in one task and get consecutive ranks and distinct slots. Existing `shard` and `slot` columns are
    replaced, and empty input gives empty output. The `source_col` and `identity` columns are evaluated several
    times, so materialize them first if they are expensive to compute.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    bucket_bits = (
        shuffle_partition_count(df.sparkSession) * _BUCKETS_PER_TASK
    ).bit_length()
    hashed_df = df.select(
        struct(*map(named, exclude_names(df.columns, ["shard", "slot"]))).alias("row"),
        struct(named(source_col)).alias("source"),
        struct(*map(named, identity)).alias("identity"),
        xxhash64(lit(seed), *map(named, identity)).alias("draw"),
    )
    source_ranks_df = _rank_within_groups(
        hashed_df,
        ["source"],
        shiftright("draw", 64 - bucket_bits),
        ["draw", "identity"],
    )

    phase = pmod(xxhash64(lit(seed), "source"), lit(_PHASES)) / _PHASES
    fractional_ranks_df = source_ranks_df.select(
        "row", "source", ((col("rank") + phase) / col("total")).alias("fraction")
    )
    interleaved_df = _rank_within_groups(
        fractional_ranks_df,
        [],
        floor(col("fraction") * (1 << bucket_bits)),
        ["fraction", "source"],
    )

    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"CAST(rank * {num_shards:d} DIV total AS INT)")
    )
    shard_start_rank = expr(f"(shard * total + {num_shards - 1:d}) DIV {num_shards:d}")
    return sharded_df.select(
        "row.*", "shard", (col("rank") - shard_start_rank).alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], bucket: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `rank` within its group and the group's `total` row count.

    `bucket` must be non-decreasing when rows are sorted by `order_cols`. Rows are numbered within each bucket and
    offset by the cumulative size of the preceding buckets, so windows over a whole group process only one count
    per bucket.
    """
    bucket_keys = [*group_cols, "bucket"]
    bucketed_df = df.withColumn("bucket", bucket)
    group_window = Window.partitionBy(*group_cols)
    bucket_offset = F.sum("count").over(group_window.orderBy("bucket")) - col("count")
    bucket_counts_df = bucketed_df.groupBy(*bucket_keys).count()
    offsets_df = bucket_counts_df.select(
        *bucket_keys,
        bucket_offset.alias("offset"),
        F.sum("count").over(group_window).alias("total"),
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_cols)) - 1
    )
    return bucketed_df.join(offsets_df, bucket_keys).withColumn(
        "rank", col("offset") + rank_in_bucket
    )
