"""Benchmark decontamination using only built-in DataFrame functions.

1. Select each item's rarest word shingles as anchors, until the remaining shingles cannot reach the similarity
   threshold on their own (prefix filtering). Every match thus contains an anchor, even if truncated or edited.
2. Look up the shingle at every word position of every document in the anchor index.
3. Verify all passages around each hit against the item by exact weighted shingle containment.

Setting `radius` restricts the results to matches that are also close by SimHash. Candidates then come from sliding
windows whose fingerprints are split into four blocks. Two fingerprints within Hamming distance `radius` have a block
within distance `radius // 4`, so an equi-join on the items' blocks and their neighbours finds every such pair.

To limit the number of windows, item lengths are rounded down to fixed window sizes (8, 12, 16, 24, 32, 48 and so on
up to 256), and document windows use a stride of four words. Each item is indexed at four consecutive offsets, so a
verbatim copy always aligns with one of its windows. Items shorter than 11 words use their exact length and a stride
of one. An edited copy is found if at least one window stays within the radius.

The documents are not shuffled. The index is broadcast in chunks of bounded size, with one scan per chunk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.arrays import let, array_range
from tallymill.llm.lookups import Lookup, document_key, filter_documents
from tallymill.llm.windows import (
    FINGERPRINT_BITS,
    fixed_window_fingerprints,
    window_fingerprints,
)
from tallymill.operators.ordering import with_row_number
from tallymill.workspace import checkpoint, checkpoint_with_metric

# Letters, digits and marks. The leading ASCII range avoids a Unicode table lookup for most characters.
_WORD = r"[a-z\p{L}\p{N}\p{M}]+"
_STRIDE = 4
_WINDOW_SIZES = (8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_BLOCKS = 4
_BLOCK_BITS = math.ceil(FINGERPRINT_BITS / _BLOCKS)
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages against benchmark items.

    A passage spans the item's word count plus a margin of one eighth on each side. It matches if it contains at
    least the fraction `threshold`, by weight, of the item's distinct shingles of `shingle_words` words. A shingle
    found in `k` of `n` items has the IDF weight `ln(1 + n / k)`, which downweights templates shared by many items.
    All matches are found, unless `radius` also requires a window within that Hamming distance of an item window.
    `index_rows` limits the size of each broadcast index chunk and never affects the result.
    """

    radius: int | None = None
    shingle_words: int = 5
    threshold: float = 0.8
    index_rows: int = 1_000_000

    @property
    def flips(self) -> list[int]:
        """Return the XOR masks by which the closest block of two fingerprints within the radius can differ."""
        counts = range(self.radius // _BLOCKS + 1)
        return [
            sum(1 << bit for bit in bits)
            for count in counts
            for bits in combinations(range(_BLOCK_BITS), count)
        ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `similarity` and `first_word` for each benchmark item found in a document.

    Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and whitespace. The most
    similar match is reported, with ties going to the earliest; `first_word` is the zero-based word offset of its
    first matching shingle. Clean documents produce no rows. Null texts, texts without words and empty tables match
    nothing, on either side. Null ids are reported as null, rows are deduplicated, and other columns are ignored.
    """
    return _find_matches(docs, col("doc_id"), benchmark, config).withColumnRenamed(
        "key", "doc_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Other rows, including null texts and duplicates, are unchanged."""
    contaminated_keys = (
        _find_matches(docs, document_key(), benchmark, config).select("key").distinct()
    )
    return filter_documents(docs, Lookup.of(contaminated_keys), "anti")


def hash_words(text: Column) -> Column:
    """Hash each lower-cased word of a text. Null text gives an empty array."""
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
    return transform(words, lambda word: xxhash64(word))


def _find_matches(
    docs: DataFrame, key: Column, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    words = hash_words(col("text")).alias("words")
    tokenized = (
        benchmark.select("item_id", words).filter(F.size("words") > 0).distinct()
    )
    items, item_count = checkpoint_with_metric(
        tokenized.withColumn("item", xxhash64("item_id", "words")), F.count("*")
    )
    weights = Lookup.of(
        _compute_shingle_weights(items, item_count, config.shingle_words)
    )
    vocabularies = Lookup.of(_build_item_vocabularies(items, weights, config))
    doc_words = docs.select(key.alias("key"), words)
    if config.radius is None:
        scans = _scan_anchor_chunks(
            doc_words, _select_anchors(items, weights, config), config
        )
    else:
        scans = _scan_index_chunks(doc_words, items, config)
    matches = (
        checkpoint(
            _verify_candidates(
                _filter_by_word_overlap(hits, vocabularies), weights, config
            )
        )
        for hits in scans
    )
    grouped_matches = reduce(DataFrame.union, matches).groupBy("key", "item_id")
    best_matches = grouped_matches.agg(
        F.max(struct("similarity", -col("first_word"), "first_word")).alias("best")
    )
    return best_matches.select("key", "item_id", "best.similarity", "best.first_word")


def _select_anchors(
    items: DataFrame, weights: Lookup, config: MatchConfig
) -> DataFrame:
    """Return each item's shingles, excluding the most frequent ones whose cumulative weight is below the threshold."""
    weight_window = Window.partitionBy("item").orderBy("weight", "shingle")
    cumulative = weights.table.withColumn(
        "share", F.sum("weight").over(weight_window) / col("item_weight")
    )
    anchors = cumulative.filter(col("share") >= config.threshold).select(
        "item", "shingle"
    )
    return anchors.join(items.select("item", F.size("words").alias("length")), "item")


def _scan_anchor_chunks(
    docs: DataFrame, anchors: DataFrame, config: MatchConfig
) -> Iterator[DataFrame]:
    """Yield the candidates for each chunk of the anchor index, or one empty DataFrame if there are no anchors."""
    index = with_row_number(anchors).withColumn(
        "part", floor((col("position") - 1) / max(1, config.index_rows))
    )
    chunks = (
        index.groupBy("part")
        .agg(collect_set(least("length", lit(config.shingle_words))))
        .collect()
    )
    if not chunks:
        yield _find_anchor_candidates(docs.limit(0), index, [config.shingle_words])
    for chunk_id, sizes in chunks:
        yield _find_anchor_candidates(
            docs, index.filter(col("part") == chunk_id), sorted(sizes)
        )


def _find_anchor_candidates(
    docs: DataFrame, anchors: DataFrame, sizes: list[int]
) -> DataFrame:
    """For each anchor hit, return a `passage` covering every match that could contain it, and its offset `first`."""
    start = col("start")
    shingles = [
        xxhash64(*(get("words", start + offset) for offset in range(size)))
        for size in sizes
    ]
    positions = docs.withColumn(
        "start", explode(array_range(0, F.size("words") - min(sizes) + 1))
    )
    probes = positions.withColumn("shingle", explode(array(*shingles)))
    hits = probes.join(
        broadcast(anchors.select("shingle", "item", "length")), "shingle"
    )

    # Align passages to a grid so that all hits from one match produce at most two distinct passages.
    span = _max_match_words(col("length"))
    passage_start = greatest(start - start % span - span, lit(0))
    passage = F.slice("words", passage_start + 1, 3 * span)
    return hits.select(
        "key", "item", "length", passage_start.alias("first"), passage.alias("passage")
    )


def _max_match_words(length: Column) -> Column:
    """Return the maximum length of a match in words, including a margin for insertions."""
    return length + 2 * shiftright(length, 3)


def _scan_index_chunks(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> Iterator[DataFrame]:
    """Yield the candidates for each chunk of the SimHash index, or one empty DataFrame if there are no items."""
    windows_per_chunk = max(1, config.index_rows // (_BLOCKS * len(config.flips)))
    numbered = with_row_number(
        _fingerprint_item_windows(items).sortWithinPartitions("size")
    )
    windows = numbered.withColumn(
        "part", floor((col("position") - 1) / windows_per_chunk)
    )
    chunks = windows.groupBy("part", "stride").agg(collect_set("size")).collect()
    if not chunks:
        yield _find_simhash_candidates(
            docs.limit(0), windows, [_STRIDE], _STRIDE, config
        )
    for chunk_id, stride, sizes in chunks:
        chunk_windows = windows.filter(
            (col("part") == chunk_id) & (col("stride") == stride)
        )
        yield _find_simhash_candidates(
            docs, chunk_windows, sorted(sizes), stride, config
        )


def _fingerprint_item_windows(items: DataFrame) -> DataFrame:
    """Fingerprint each item using the largest window size that fits at every alignment.

    Adjacent long windows are nearly identical, so keep only one full set of alignments per eighth of a window.
    """
    length = F.size("words")
    window_size = array_max(
        F.filter(lit(list(_WINDOW_SIZES)), lambda size: size + _STRIDE - 1 <= length)
    )
    sized_items = items.select(
        "item",
        "words",
        length.alias("length"),
        coalesce(window_size, length).alias("window"),
        when(window_size.isNull(), 1).otherwise(_STRIDE).alias("stride"),
    )
    should_index = (
        col("start") % greatest(shiftright("size", 3), lit(_STRIDE)) < _STRIDE
    )
    windows = window_fingerprints(sized_items, array("window"), stride=1).filter(
        should_index
    )
    return windows.drop("words", "window").withColumnsRenamed(
        {"start": "offset", "fingerprint": "wanted"}
    )


def _find_simhash_candidates(
    docs: DataFrame,
    item_windows: DataFrame,
    sizes: list[int],
    stride: int,
    config: MatchConfig,
) -> DataFrame:
    """Return the `passage`, and its offset `first`, around each document window within the radius of an item window."""
    neighbours = _explode_block_keys(item_windows, "wanted").withColumn(
        "flip", explode(lit(config.flips))
    )
    block_key = col("block").bitwiseXOR(col("flip")).alias("block")
    index = neighbours.select(block_key, "wanted", "item", "length", "offset")
    probes = _explode_block_keys(
        fixed_window_fingerprints(docs, sizes, stride), "fingerprint"
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("wanted")))
    hits = probes.join(broadcast(index), "block").filter(
        hamming_distance <= config.radius
    )

    # Pad the passage by an eighth of the item length on each side to allow for inserted words.
    aligned_start = col("start") - col("offset")
    margin = shiftright("length", 3)
    passage_start = greatest(aligned_start - margin, lit(0))
    passage = F.slice(
        "words",
        passage_start + 1,
        aligned_start + col("length") + margin - passage_start,
    )
    return hits.select(
        "key", "item", "length", passage_start.alias("first"), passage.alias("passage")
    )


def _explode_block_keys(windows: DataFrame, fingerprint_col: str) -> DataFrame:
    """Explode each window into one row per `block`, a join key packing the window size, block index and block bits."""
    block_index = col("block_number")
    bits = call_function(
        "shiftright", col(fingerprint_col), block_index * _BLOCK_BITS
    ).bitwiseAND((1 << _BLOCK_BITS) - 1)
    exploded = windows.withColumn("block_number", explode(lit(list(range(_BLOCKS)))))
    return exploded.withColumn(
        "block",
        bits.bitwiseOR(shiftleft(col("size") * _BLOCKS + block_index, _BLOCK_BITS)),
    )


def _build_item_vocabularies(
    items: DataFrame, weights: Lookup, config: MatchConfig
) -> DataFrame:
    """Return each item's distinct words and the minimum number of them that a match must contain.

    Every word but the last few starts its own shingle, and the threshold bounds how many shingles can be missing.
    """
    max_missing = ceil(
        (1 - config.threshold) * F.sum("weight") / F.min("weight")
    ).alias("spare")
    vocabulary = array_distinct("words")
    min_overlap = F.size(vocabulary) - (config.shingle_words - 1) - col("spare")
    with_max_missing = items.join(
        weights.table.groupBy("item").agg(max_missing), "item"
    )
    return with_max_missing.select(
        "item", vocabulary.alias("vocabulary"), min_overlap.alias("needed")
    )


def _filter_by_word_overlap(hits: DataFrame, vocabularies: Lookup) -> DataFrame:
    """Filter passages by word overlap with their item, then deduplicate. Common words cause many false positives."""
    joined = vocabularies.join(hits, ["item"], "inner", spread_by="key")
    candidates = joined.filter(
        F.size(array_intersect("passage", "vocabulary")) >= col("needed")
    )
    return candidates.groupBy("key", "item", "length", "passage").agg(
        F.min("first").alias("first")
    )


def _verify_candidates(
    candidates: DataFrame, weights: Lookup, config: MatchConfig
) -> DataFrame:
    """Score a sliding window starting at each item shingle in a passage, and keep those that meet the threshold.

    A running sum adds a shingle's weight when it enters the window and subtracts it when it leaves.
    A repeated shingle is added only after its previous occurrence has left, so it counts once per window.
    """
    position, length, weight, delta = map(col, ("place", "length", "weight", "change"))
    shingles = posexplode(
        _hash_shingles(col("passage"), config.shingle_words, length)
    ).alias("place", "shingle")
    hashed = candidates.withColumn("passage_hash", xxhash64("passage"))
    passage_shingles = hashed.select(
        "key", "item", "length", "passage_hash", "first", shingles
    )
    passage_window = Window.partitionBy("key", "item", "passage_hash")
    by_shingle = passage_window.orderBy("shingle", "place")
    prev_position = when(
        lag("shingle").over(by_shingle) == col("shingle"), lag("place").over(by_shingle)
    )
    max_offset = greatest(_max_match_words(length) - config.shingle_words, lit(0))
    enter_event = struct(col("counts_from").alias("start"), weight.alias("change"))
    exit_event = struct(position.alias("start"), (-weight).alias("change"))
    preceding_events = passage_window.orderBy("start", delta.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        weights.join(passage_shingles, ["item", "shingle"], "inner", spread_by="key")
        .withColumn("counts_from", greatest(position - max_offset, prev_position + 1))
        .select("*", inline(array(enter_event, exit_event)))
        .withColumn(
            "similarity", F.sum(delta).over(preceding_events) / col("item_weight")
        )
        .filter((delta < 0) & (col("similarity") >= config.threshold))
        .select(
            "key",
            "item_id",
            "similarity",
            (col("first") + position).alias("first_word"),
        )
    )


def _compute_shingle_weights(
    items: DataFrame, item_count: int, shingle_words: int
) -> DataFrame:
    """Compute IDF weights for each item's shingles, scaled to integers so that sums are order-independent."""
    shingle = explode(
        array_distinct(_hash_shingles(col("words"), shingle_words, F.size("words")))
    ).alias("shingle")
    item_shingles = items.select("item", "item_id", shingle)
    idf = F.round(_WEIGHT_SCALE * log1p(item_count / F.count("*"))).cast("long")
    weights = Lookup.of(item_shingles.groupBy("shingle").agg(idf.alias("weight")))
    weighted = weights.join(item_shingles, ["shingle"], "inner", spread_by="item")
    return weighted.join(
        weighted.groupBy("item").agg(F.sum("weight").alias("item_weight")), "item"
    )


def _hash_shingles(word_hashes: Column, size: int, item_length: Column) -> Column:
    """Hash every shingle of `size` words, or of `item_length` words if the item is shorter."""

    def hash_shingle(words: Column, start: Column) -> Column:
        return xxhash64(
            *(
                when(item_length > offset, get(words, start + offset))
                for offset in range(size)
            )
        )

    def hash_all_shingles(words: Column) -> Column:
        starts = array_range(0, F.size(words) - least(item_length, lit(size)) + 1)
        return transform(starts, lambda start: hash_shingle(words, start))

    return let(word_hashes, hash_all_shingles)
