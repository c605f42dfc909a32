"""SimHash fingerprints of sliding word windows, using only built-in DataFrame functions.

Each of a fingerprint's 63 bits is set if it is set in more than half of the window's word hashes. The 63 counters
are packed into nine longs, each with seven 9-bit lanes, so one addition updates seven counters. Prefix sums are
computed once per text, and the counts for any window are then a difference of prefix sums. The sums reset in blocks
the size of the largest window, because a lane overflows above 511 and Spark copies the accumulator array at every
step.

Prefix sums need higher-order functions, which Spark interprets. For short windows it is cheaper to sum each window
directly with plain arithmetic, which supports code generation. Both approaches produce the same fingerprints.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    element_at,
    explode,
    get,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    transform,
    zeroifnull,
)

from tallymill.llm.arrays import let, array_range

FINGERPRINT_BITS = 63
MAX_WINDOW_SIZE = 256
MAX_STRIDE = 7

# The codegen path has one term per word, so plan size and cost grow with the number of strides per window.
_COMPILED_STRIDES = 16
_LANE_BITS = 9
_LANE_CAPACITY = (1 << _LANE_BITS) - 1
_LANE_ONES = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, _LANE_BITS))
_NARROW_BITS = MAX_STRIDE.bit_length()
_NARROW_ONES = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, _NARROW_BITS))
_COUNTERS = [f"from_bit_{bit}" for bit in range(_LANE_BITS)]


def fixed_window_fingerprints(
    texts: DataFrame, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Compute the same result as `window_fingerprints` for window sizes that are constant across rows."""
    if stride > MAX_STRIDE or max(sizes) > _COMPILED_STRIDES * stride:
        return window_fingerprints(texts, lit(list(sizes)), stride, max(sizes))
    start = col("start")
    size = col("size")
    num_words = F.size("words")
    sums_by_size: dict[int, list[Column]] = {}
    for stride_start in range(0, max(sizes), stride):
        hashes = [
            zeroifnull(get("words", start + (stride_start + offset)))
            for offset in range(stride)
        ]
        counts = _widen_counts(_narrow_counts(hashes))
        sums_by_size[stride_start + stride] = (
            list(map(add, sums_by_size[stride_start], counts))
            if stride_start
            else counts
        )
    windows = (
        texts.withColumn(
            "start", explode(array_range(0, num_words - min(sizes) + 1, stride))
        )
        .withColumn(
            "sums",
            array(
                *(
                    counter
                    for window_size in sizes
                    for counter in sums_by_size[window_size]
                )
            ),
        )
        .select("*", posexplode(lit(list(sizes))).alias("size_number", "size"))
        .filter(start + size <= num_words)
    )
    counters = [
        get("sums", col("size_number") * _LANE_BITS + bit) for bit in range(_LANE_BITS)
    ]
    return windows.select(
        *texts.columns,
        "start",
        "size",
        _majority_bits(counters, size).alias("fingerprint"),
    )


def window_fingerprints(
    texts: DataFrame, sizes: Column, stride: int, max_size: int = MAX_WINDOW_SIZE
) -> DataFrame:
    """Explode each row into one row per window over `words`, adding `start`, `size` and `fingerprint`.

    `words` is an array of hashes. `sizes` is an array of multiples of `stride`, each at most `max_size`. Windows
    start at every multiple of `stride`.
    """
    if not 1 <= stride <= MAX_STRIDE or max_size > MAX_WINDOW_SIZE:
        raise ValueError(
            f"strides go up to {MAX_STRIDE} words and windows up to {MAX_WINDOW_SIZE}"
        )
    words = col("words")
    strides_per_block = max_size // stride
    block_size = strides_per_block * stride
    block_prefix_sums = transform(
        array_range(0, F.size(words) + 1, block_size),
        lambda block_start: _prefix_sums(
            words, block_start, least(block_start + block_size, F.size(words)), stride
        ),
    )

    def get_block_index(word_index: Column) -> Column:
        return (word_index / block_size).cast("int")

    def get_sums(block_index: Column, stride_index: Column) -> Column:
        return get(get("sections", block_index), stride_index.cast("int"))

    start = col("start")
    stop = col("start") + col("size")
    boundary_sums = {
        "before": get_sums(get_block_index(start), start % block_size / stride),
        "carried": get_sums(
            get_block_index(start),
            (get_block_index(stop) - get_block_index(start)) * strides_per_block,
        ),
        "after": get_sums(get_block_index(stop), stop % block_size / stride),
    }
    windows = (
        texts.withColumn("sections", block_prefix_sums)
        .withColumn("size", explode(sizes))
        .withColumn(
            "start", explode(array_range(0, F.size(words) - col("size") + 1, stride))
        )
        .withColumns(boundary_sums)
    )
    counters = [
        col("carried")[name] - col("before")[name] + col("after")[name]
        for name in _COUNTERS
    ]
    return windows.select(
        *texts.columns,
        "start",
        "size",
        _majority_bits(counters, col("size")).alias("fingerprint"),
    )


def _prefix_sums(words: Column, start: Column, stop: Column, stride: int) -> Column:
    """Return the counter prefix sums: zero at `start`, then one entry per complete stride up to `stop`."""

    def count_stride_bits(hashes: Column) -> Column:
        counts = _narrow_counts([hashes[f"word_{offset}"] for offset in range(stride)])
        return struct(*(count.alias(name) for count, name in zip(counts, _COUNTERS)))

    def add_counts(state: Column) -> Column:
        counts = _widen_counts(
            [state["narrow"][name] for name in _COUNTERS[:_NARROW_BITS]]
        )
        return struct(
            *(
                (state["last"][name] + count).alias(name)
                for count, name in zip(counts, _COUNTERS)
            )
        )

    def append_prefix_sum(acc: Column, index: Column) -> Column:
        hashes = struct(
            *(
                get(words, index + offset).alias(f"word_{offset}")
                for offset in range(stride)
            )
        )
        state = struct(
            element_at(acc, -1).alias("last"),
            let(hashes, count_stride_bits).alias("narrow"),
        )
        return concat(acc, transform(array(state), add_counts))

    zero = struct(*(lit(0).cast("long").alias(name) for name in _COUNTERS))
    return aggregate(
        array_range(start, stop - stride + 1, stride), array(zero), append_prefix_sum
    )


def _narrow_counts(hashes: list[Column]) -> list[Column]:
    """Count a stride's set bits by position in 3-bit lanes, which takes three additions per word instead of nine."""
    return [
        reduce(add, (_extract_lanes(word, bit, _NARROW_ONES) for word in hashes))
        for bit in range(_NARROW_BITS)
    ]


def _widen_counts(counts: list[Column]) -> list[Column]:
    """Widen counts from 3-bit lanes to the 9-bit lanes of the nine packed counters."""
    mask = _LANE_ONES * MAX_STRIDE
    return [
        _extract_lanes(counts[bit % _NARROW_BITS], bit - bit % _NARROW_BITS, mask)
        for bit in range(_LANE_BITS)
    ]


def _extract_lanes(value: Column, shift: int, mask: int) -> Column:
    return (shiftright(value, shift) if shift else value).bitwiseAND(mask)


def _majority_bits(counters: list[Column], size: Column) -> Column:
    """Bias each lane so that a count above `size / 2` carries into its top bit, then combine those bits.

    The result is marked non-nullable. Otherwise a join would evaluate it a second time just to filter out nulls.
    """
    bias = (_LANE_CAPACITY // 2 - shiftright(size, 1)) * _LANE_ONES
    carries = (
        _extract_lanes(counter + bias, _LANE_BITS - 1, _LANE_ONES)
        for counter in counters
    )
    bits = (shiftleft(carry, bit) for bit, carry in enumerate(carries))
    return zeroifnull(reduce(lambda acc, x: acc.bitwiseOR(x), bits))
