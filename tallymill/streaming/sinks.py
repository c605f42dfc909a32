"""Streaming sinks that incrementally update a date-partitioned dataset.

Spark replays the last micro-batch after a failure, so every sink is idempotent. None of them uses a watermark,
so late-arriving rows are never dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tallymill import storage
from tallymill.sources.datasets import Dataset, append_new, merge_rows

LAST_BATCH = "last_batch"


def append_deduplicated(
    stream_df: DataFrame, dataset: Dataset, key: str
) -> DataStreamWriter:
    """Append rows to their date partitions, deduplicating on `key`. Rows with the same key must be identical.

    Each batch is checked against the keys already stored in the affected partitions, so there is no streaming
    state that grows over time.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new(batch_df, dataset, key)

    return stream_df.writeStream.foreachBatch(append_batch)


def accumulate(
    stream_df: DataFrame,
    dataset: Dataset,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    agg_exprs: Sequence[Column],
) -> DataStreamWriter:
    """Merge each batch's aggregates into stored running totals. `keys` must include the date partition column.

    `summarize` aggregates a batch to one row per key, and `agg_exprs` combine those rows with the existing ones.
    Each stored row records the last batch ID applied to it, so a replayed batch is not counted twice.

    Batch IDs are only meaningful within one checkpoint location. The dataset is therefore owned by the query that
    first wrote to it. Any other query is rejected because it would skip new rows or double-count old ones.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        def combine(existing_df: DataFrame, summary_df: DataFrame) -> DataFrame:
            applied_keys_df = existing_df.filter(col(LAST_BATCH) >= batch_id).select(
                struct(*keys).alias("_key")
            )
            delta_df = summary_df.join(
                applied_keys_df, struct(*keys) == col("_key"), "anti"
            )
            return (
                existing_df.unionByName(delta_df)
                .groupBy(*keys)
                .agg(*agg_exprs, F.max(LAST_BATCH).alias(LAST_BATCH))
            )

        _claim_dataset(batch_df.sparkSession, dataset)
        merge_rows(
            summarize(batch_df).withColumn(LAST_BATCH, lit(batch_id).cast("bigint")),
            dataset,
            keys,
            combine,
        )

    return stream_df.writeStream.foreachBatch(merge_batch)


def upsert(aggregated_df: DataFrame, dataset: Dataset, key: str) -> DataStreamWriter:
    """Upsert each batch's updated rows from a streaming aggregation with one row per non-null key."""

    def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, key, "anti").unionByName(updates_df)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_rows(batch_df, dataset, [key], apply_updates)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _claim_dataset(spark: SparkSession, dataset: Dataset) -> None:
    """Record the current query ID in a marker file, or raise if another query owns the dataset.

    Spark's readers ignore the marker file because its name starts with an underscore.
    """
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    marker_path = storage.qualify(spark, f"{dataset.path.rstrip('/')}/_stream.txt")
    if not storage.exists(spark, marker_path):
        storage.write_text(spark, marker_path, query_id)
    elif (owner_id := storage.read_settings(marker_path)) != query_id:
        raise ValueError(
            f"{dataset.path} belongs to the stream {owner_id}; use its progress folder, or a new dataset"
        )
