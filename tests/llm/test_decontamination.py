import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    hash_words,
)
from tallymill.llm.queries import benchmark_leaks
from tallymill.llm.tables import read_table
from tallymill.llm.windows import fixed_window_fingerprints, window_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    without_broadcasts,
)
from tests.support import assert_rows_equal


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def majority_vote_bits(hashes):
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(63)
    )


def replace_words(text, *positions):
    return " ".join(
        f"edit{n}" if n in positions else word for n, word in enumerate(text.split())
    )


@pytest.mark.parametrize(
    "stride, sizes", [(1, [1, 5]), (4, [8, 24, 64]), (4, [8, 256]), (7, [7])]
)
def test_window_fingerprints_match_bitwise_majority_vote(spark, stride, sizes):
    rng = Random(stride)
    doc_hashes = [
        [rng.getrandbits(64) - (1 << 63) for _ in range(length)]
        for length in (0, 3, 8, 600)
    ] + [[-1] * 520]
    df = spark.createDataFrame(list(enumerate(doc_hashes)), "n int, words array<long>")
    expected = [
        (n, start, size, majority_vote_bits(word_hashes[start : start + size]))
        for n, word_hashes in enumerate(doc_hashes)
        for size in sizes
        for start in range(0, len(word_hashes) - size + 1, stride)
    ]
    assert_rows_equal(
        window_fingerprints(df, lit(sizes), stride, max(sizes)).drop("words"), expected
    )
    assert_rows_equal(
        fixed_window_fingerprints(df, sizes, stride).drop("words"), expected
    )


@pytest.mark.parametrize(
    "radius, index_rows", [(7, 1_000_000), (7, 25_000), (None, 1_000_000), (None, 100)]
)
def test_detects_exact_copies_at_any_length_and_offset(spark, radius, index_rows):
    items = {
        length: generate_text(length, length)
        for length in (2, 5, 10, 11, 14, 15, 27, 50, 51, 700)
    }
    cases = [(length, offset) for length in items for offset in (0, 1, 2, 3, 254, 509)]
    texts = [
        f"{generate_text('a', offset)} {items[length]} {generate_text('b', n % 3)}"
        for n, (length, offset) in enumerate(cases)
    ]
    docs = documents(spark, enumerate([*texts, generate_text("clean", 2000)]))
    actual = find_contamination(
        docs,
        benchmark(spark, items.items()),
        MatchConfig(radius, index_rows=index_rows),
    )
    assert_rows_equal(
        actual, [(n, length, 1.0, offset) for n, (length, offset) in enumerate(cases)]
    )


def make_near_duplicates():
    """Return synthetic benchmark items and texts containing truncated or edited copies of them."""
    rng = Random(5)
    template = generate_text("template", 20)
    items = {
        length: generate_text(length, length)
        for length in (3, 9, 10, 15, 19, 29, 35, 51, 120)
    }
    items |= {200 + n: f"{template} {generate_text(200 + n, 15)}" for n in range(3)} | {
        300: " ".join([generate_text("r", 7)] * 4)
    }
    texts = []
    for item in items.values():
        words = item.split()
        margin = max(1, (len(words) - 4) // 5)
        for offset in (0, 1, 2, 3, *rng.sample(range(4, 200), 4)):
            i = rng.randrange(len(words))
            copies = [
                words[margin:],
                words[:-margin],
                words[: -margin - 1],
                replace_words(item, i).split(),
            ]
            copies += [
                words[:i] + words[i + 1 :],
                words[i:] + words[:i],
                words[:i] * 2 + words[i:-1],
            ]
            copies += [
                words[:i] + generate_text("gap", gap).split() + words[i:]
                for gap in (1, margin + 2, len(words))
            ]
            texts += [
                " ".join(
                    [
                        generate_text("a", offset),
                        *copy,
                        generate_text("b", offset % 3 * 9),
                    ]
                )
                for copy in copies
            ]
    return items, texts


def find_copies_brute_force(items, texts):
    def get_shingles(text, size):
        words = text.split()
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    sizes = {item_id: min(5, len(text.split())) for item_id, text in items.items()}
    counts = Counter(
        shingle
        for item_id, text in items.items()
        for shingle in set(get_shingles(text, sizes[item_id]))
    )
    for item_id, size in sizes.items():
        length = len(items[item_id].split())
        weights = {
            s: round(1000 * math.log1p(len(items) / counts[s]))
            for s in get_shingles(items[item_id], size)
        }
        for doc_id, text in enumerate(texts):
            doc_shingles, span = (
                get_shingles(text, size),
                length + length // 8 * 2 - size + 1,
            )
            starts = [
                start
                for start, shingle in enumerate(doc_shingles)
                if shingle in weights
            ]
            scores = {
                start: sum(
                    weights.get(s, 0) for s in set(doc_shingles[start : start + span])
                )
                for start in starts
            }
            if (
                similarity := max(scores.values(), default=0) / sum(weights.values())
            ) >= 0.8:
                yield doc_id, item_id, similarity, max(scores, key=scores.get)


def test_near_duplicate_detection_matches_brute_force(spark):
    items, texts = make_near_duplicates()
    docs = documents(spark, enumerate(texts))
    items_df = benchmark(spark, items.items())
    expected = list(find_copies_brute_force(items, texts))
    contaminated_ids = {doc_id for doc_id, *_ in expected}
    assert 0 < len(contaminated_ids) < len(texts)
    assert_rows_equal(find_contamination(docs, items_df), expected)
    assert_rows_equal(
        drop_contaminated(docs, items_df),
        [row for row in enumerate(texts) if row[0] not in contaminated_ids],
    )


def test_block_index_finds_exactly_the_windows_within_hamming_radius(spark):
    item, rng = generate_text("item", 27), Random(3)
    docs = documents(
        spark,
        enumerate(
            [
                item,
                *(replace_words(item, *rng.sample(range(27), 2)) for _ in range(150)),
            ]
        ),
    )
    hashes = dict(docs.select("doc_id", hash_words(col("text"))).collect())
    item_fingerprints = [
        majority_vote_bits(hashes[0][offset : offset + 24]) for offset in range(4)
    ]
    distances = {
        n: min(
            (majority_vote_bits(words[:24]) ^ fp).bit_count()
            for fp in item_fingerprints
        )
        for n, words in hashes.items()
    }
    assert {7, 8} <= set(distances.values())
    actual = find_contamination(
        docs, benchmark(spark, [(1, item)]), MatchConfig(radius=7, threshold=0.01)
    )
    assert_rows_equal(
        actual.select("doc_id"),
        [(n,) for n, distance in distances.items() if distance <= 7],
    )


def test_candidates_are_verified_by_weighted_shingles(spark):
    template = generate_text("template", 54)
    items = [(n, f"{template} {generate_text(n, 10)}") for n in range(9)] + [
        (9, generate_text("plain", 104))
    ]
    texts = [
        template,
        "«" + items[0][1].upper().replace(" ", ",\n ") + "»",
        replace_words(items[9][1], 50),
    ]
    docs = documents(spark, enumerate(texts))
    items_df = benchmark(spark, items)
    assert_rows_equal(
        find_contamination(docs, items_df), [(1, 0, 1.0, 0), (2, 9, 0.95, 0)]
    )
    common = 50 * math.log1p(10 / 9)
    rare = 10 * math.log1p(10)
    matches = find_contamination(
        docs.filter("doc_id = 0"), items_df, MatchConfig(threshold=0.5)
    )
    assert [row.similarity for row in matches.collect()] == pytest.approx(
        [common / (common + rare)] * 9, abs=1e-3
    )


def test_handles_edge_case_rows_without_broadcasts(spark):
    item = generate_text("item", 20)
    clean_text = generate_text("clean", 30)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (20, clean_text),
        (20, clean_text),
    ]
    contaminated_rows = [
        (None, item),
        (20, item),
        *[(21, f"{item} {item}")] * 2,
        (22, f"{generate_text(1, 99_999)} {item}"),
    ]
    docs = with_clashing_columns(
        documents(spark, clean_rows + contaminated_rows), "item", "item_id"
    )
    items_df = with_clashing_columns(
        benchmark(spark, [(None, item), (None, item), (2, None), (3, ""), (4, "?!")])
    )
    with without_broadcasts(spark):
        assert_rows_equal(
            drop_contaminated(docs, items_df),
            with_clashing_columns(documents(spark, clean_rows), "item", "item_id"),
        )
    expected = [
        (None, None, 1.0, 0),
        (20, None, 1.0, 0),
        (21, None, 1.0, 0),
        (22, None, 1.0, 99_999),
    ]
    assert_rows_equal(find_contamination(docs, items_df), expected)


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 20))]
    assert_rows_equal(
        drop_contaminated(documents(spark, rows), benchmark(spark, [])), rows
    )
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).count() == 0


def test_benchmark_leaks_match_brute_force_substring_search(spark, data_dir):
    def read_normalized(table_name):
        rows = read_table(spark, data_dir, table_name).collect()
        return {
            row[0]: " ".join(["", *re.findall(r"\w+", row.text.lower()), ""])
            for row in rows
            if row.text
        }

    items = read_normalized("benchmark")
    expected = [
        (n, item)
        for n, text in read_normalized("documents").items()
        for item in items
        if items[item] in text
    ]
    assert expected
    assert_rows_equal(
        benchmark_leaks(spark, data_dir).select("doc_id", "item_id"), expected
    )
