"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints.

Fingerprints that differ in at most `d` bits match in at least `8 - d` of their eight bytes. An inverted index from
byte values at given positions to fingerprints generates candidate pairs. Pairs with fewer matching bytes than that
minimum are pruned, and the rest are verified by exact Hamming distance.

A byte has only 256 values, so single-byte keys would produce a quadratic number of candidate pairs. Posting lists
are therefore keyed by three byte positions, covering every way that a qualifying pair could match, and oversized
lists are split on additional positions. No pair is missed, and even the longest final list has at most `256 ** d`
entries. Fingerprints are deduplicated before indexing.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from tallymill.llm.components import connected_components
from tallymill.llm.lookups import Lookup, document_key, filter_documents
from tallymill.llm.rowwise import map_values
from tallymill.session import ship_package
from tallymill.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BYTES = 8
_KEY_BYTES = 3
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed 64-bit integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased, and every occurrence of a shingle counts. A text with
    fewer than `shingle_words` words forms a single shingle. Null text or text with no words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(8 * _BYTES, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Null and empty texts share fingerprint zero and so form one group. There is one output row per input row, even
    with duplicate ids. Rows with null ids are grouped normally; a group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input gives empty output.
    """
    members_df = _assign_groups(docs_df, shingle_words, max_distance)
    return members_df.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the minimum id is kept, with null ids ordered last. Ties between rows with the same id and text are
    broken arbitrarily.
    """
    members_df = _assign_groups(docs_df, shingle_words, max_distance)
    key_counts_df = members_df.groupBy(
        "key", (col("key") == col("keeper")).alias("kept")
    ).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter(~col("kept") | (col("count") > 1)), "surplus"
    )
    unique_df = filter_documents(
        docs_df, Lookup.of(duplicate_keys_df.select("key")), "anti"
    )
    duplicate_canonical_keys = Lookup.of(duplicate_keys_df.filter("kept").select("key"))
    if not duplicate_canonical_keys.size:
        return unique_df
    return unique_df.union(
        filter_documents(docs_df, duplicate_canonical_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def fingerprint_links(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    split_threshold: int = 256,
) -> DataFrame:
    """Find all pairs `a`, `b` within Hamming distance `max_distance` among distinct `fingerprint` values.

    The result may contain duplicate pairs. Posting lists with more than `split_threshold` entries are split, which
    affects performance but not which pairs are found.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("eight bytes can index distances of 0 to 3 bits")
    postings_df = _build_postings(fingerprints_df, max_distance, split_threshold)
    posting_lists_df = postings_df.groupBy("positions", "bytes").agg(
        collect_list("fingerprint").alias("entries")
    )
    ship_package(fingerprints_df.sparkSession)
    candidate_lists_df = posting_lists_df.filter(size("entries") > 1).select("entries")
    return candidate_lists_df.mapInArrow(
        partial(_verify_pairs, max_distance=max_distance), "a long, b long"
    )


def _assign_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper`, the key of its group's canonical document."""
    keyed_df = docs_df.select(document_key().alias("key"), "text")
    hashed_df = map_values(
        keyed_df,
        "text",
        partial(_fingerprint_row, shingle_words),
        "fingerprint long",
        keep=["key"],
    )
    fingerprints_df = materialize(hashed_df, "fingerprints")
    nulls_last_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    by_fingerprint_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(nulls_last_key).alias("first"), count("*").alias("rows")
    )
    distinct_df = materialize(by_fingerprint_df, "distinct-fingerprints")

    edges_df = fingerprint_links(distinct_df, max_distance)
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    with_root_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups_df = with_root_df.groupBy("root").agg(
        F.min("first")["key"].alias("keeper"), F.sum("rows").alias("rows")
    )
    canonical_lookup = Lookup.of(groups_df.filter(col("rows") > 1).drop("rows"))
    canonical_keys_df = canonical_lookup.join(
        with_root_df, ["root"], "inner", spread_by="fingerprint"
    ).select("fingerprint", "keeper")
    members_df = Lookup.of(canonical_keys_df).join(
        fingerprints_df, ["fingerprint"], "left", spread_by="key"
    )
    return members_df.withColumn("keeper", coalesce("keeper", "key"))


def _fingerprint_row(shingle_words: int, text: str | None) -> tuple[int]:
    return (fingerprint(text, shingle_words),)


def _build_postings(
    fingerprints_df: DataFrame, max_distance: int, split_threshold: int
) -> DataFrame:
    """Build inverted index postings keyed by `positions` (a byte mask) and `bytes` (the masked fingerprint)."""
    max_depth = _BYTES - max_distance
    unindexed_df = fingerprints_df.select(
        "fingerprint", _byte_mask(()).alias("positions")
    )
    pending_df, depth, finished_dfs = (
        _split_postings(unindexed_df, 0, _KEY_BYTES, max_distance),
        _KEY_BYTES,
        [],
    )
    while depth < max_depth:
        list_sizes_df = pending_df.groupBy("positions", "bytes").count()
        oversized_keys = Lookup.of(
            list_sizes_df.filter(col("count") > split_threshold).drop("count")
        )
        if not oversized_keys.size:
            break
        within_limit_df, oversized_df = (
            oversized_keys.join(
                pending_df, ["positions", "bytes"], how, spread_by="fingerprint"
            )
            for how in ("anti", "semi")
        )
        finished_dfs.append(within_limit_df)
        next_depth = min(2 * depth, max_depth)
        pending_df, depth = (
            _split_postings(oversized_df, depth, next_depth, max_distance),
            next_depth,
        )
    return reduce(DataFrame.unionByName, finished_dfs, pending_df)


def _split_postings(
    postings_df: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Split posting lists by extending their keys from `depth` to `next_depth` byte positions.

    A near-duplicate pair differs in at most `max_distance` bytes, so its first `next_depth` matching positions are
    among the first `next_depth + max_distance`. Both fingerprints appear in the list keyed by those positions.
    """
    masks_by_prefix: dict[tuple[int, ...], list[Column]] = {}
    for positions in combinations(range(next_depth + max_distance), next_depth):
        masks_by_prefix.setdefault(positions[:depth], []).append(_byte_mask(positions))
    cases = (
        when(col("positions") == _byte_mask(prefix), array(*masks))
        for prefix, masks in masks_by_prefix.items()
    )
    exploded_df = postings_df.select(
        "fingerprint", explode(coalesce(*cases)).alias("positions")
    )
    return exploded_df.withColumn(
        "bytes", col("fingerprint").bitwiseAND(col("positions"))
    )


def _byte_mask(positions: tuple[int, ...]) -> Column:
    mask = bytes(0xFF * (position in positions) for position in range(_BYTES))
    return lit(int.from_bytes(mask, "little", signed=True)).cast("long")


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield pairs within `max_distance` bits by comparing entries `offset` apart, vectorized across posting lists."""
    for batch in batches:
        entries = batch.column(0).flatten().to_numpy()
        lengths = batch.column(0).value_lengths().to_numpy()
        list_end = np.repeat(np.cumsum(lengths), lengths)
        active_indices = np.arange(len(entries))
        for offset in range(1, lengths.max(initial=0)):
            active_indices = active_indices[
                active_indices + offset < list_end[active_indices]
            ]
            diff_bits = (
                entries[active_indices] ^ entries[active_indices + offset]
            ).view(np.uint64)
            matching_byte_counts = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(matching_byte_counts >= _BYTES - max_distance)
            match_indices = active_indices[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            if len(match_indices):
                yield pa.record_batch(
                    {"a": entries[match_indices], "b": entries[match_indices + offset]}
                )
