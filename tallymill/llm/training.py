"""Size-limited stratified sampling of labelled documents for classifier training."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tallymill.llm.features import SparseVector
from tallymill.llm.lookups import Lookup
from tallymill.llm.rowwise import map_values
from tallymill.parallelism import repartition_by_hash

_HASH_RANGE = 1 << 52
_OVERSAMPLING = 1.5


@dataclass(frozen=True)
class Sample:
    """Training examples in deterministic order, with per-label row counts for the full table."""

    labels: list
    vectors: list[SparseVector]
    population: dict


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def draw_sample(
    texts: DataFrame,
    labels: DataFrame,
    vectorize: Callable[[str], SparseVector],
    max_examples: int,
    max_bytes: int,
    seed: int,
) -> Sample:
    """Sample (`doc_id`, `label`) rows using a seeded hash, and collect the feature vectors of their `texts`.

    The `max_examples` row budget and `max_bytes` text budget are split evenly across labels; the text that crosses a
    label's byte limit is the last one included. Ids are sampled before joining to `texts` on the shared columns, to
    avoid shuffling the corpus. Texts are never truncated, and only their vectors are collected to the driver. Rows
    missing an id, text or label are excluded, and the rest are deduplicated.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    if not label_counts:
        return Sample([], [], label_counts)
    rows_per_label = max(1, max_examples // len(label_counts))
    bytes_per_label = max_bytes / len(label_counts)
    fractions = [
        min(1.0, _OVERSAMPLING * rows_per_label / count)
        for count in label_counts.values()
    ]
    fraction = map_from_arrays(lit(list(label_counts)), lit(fractions))[col("label")]
    normalized_hash = (
        pmod(xxhash64(lit(seed), "doc_id"), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    sampled = Lookup.of(valid_labels.filter(normalized_hash < fraction).distinct())
    labelled = sampled.join(
        texts,
        [name for name in valid_labels.columns if name in texts.columns],
        "inner",
        spread_by="text",
    )
    sort_key = xxhash64(lit(seed), "doc_id", "text", "label").alias("turn")
    candidates = (
        labelled.filter(col("text") != "").select(sort_key, "label", "text").distinct()
    )

    label_window = Window.partitionBy("label").orderBy("turn")
    preceding_bytes = F.sum(octet_length("text")).over(label_window) - octet_length(
        "text"
    )
    within_budget = (row_number().over(label_window) <= rows_per_label) & (
        preceding_bytes < bytes_per_label
    )
    selected = repartition_by_hash(
        candidates.withColumn("fits", within_budget).filter("fits"), "turn"
    )
    features = map_values(
        selected,
        "text",
        vectorize,
        "buckets array<int>, values array<float>",
        keep=["turn", "label"],
    )
    examples = features.filter(size("buckets") > 0).toArrow().sort_by("turn")
    buckets, values = (
        [row.values.to_numpy() for row in examples[name]]
        for name in ("buckets", "values")
    )
    return Sample(
        examples["label"].to_pylist(), list(zip(buckets, values)), label_counts
    )
