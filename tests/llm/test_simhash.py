import re
from itertools import combinations, pairwise
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tallymill.llm.components import connected_components
from tallymill.llm.queries import near_duplicates
from tallymill.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_links,
    near_duplicate_groups,
)
from tallymill.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    without_broadcasts,
)
from tests.support import assert_rows_equal

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bit_strings = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*bit_strings)),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_hamming_distance(values, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    }


def test_fingerprint_matches_reference_simhash():
    for text in [
        *EDGE_CASE_TEXTS,
        "A\x0bB\x0cc d",
        "a b c a b c a b",
        "same " * 70_000 + generate_text(0, 5),
    ]:
        assert fingerprint(text) & UINT64_MASK == reference_simhash(text)


@pytest.mark.parametrize("distance, list_size", [(0, 2), (2, 1000), (2, 3), (3, 20)])
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, list_size
):
    rng = Random(1)
    centres = [0, UINT64_MASK, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - (1 << 63) for mask in flip_masks}
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    actual = {
        tuple(sorted(pair))
        for pair in fingerprint_links(df, distance, list_size).collect()
    }
    assert actual == find_pairs_within_hamming_distance(fingerprints, distance)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 160), 60)),
        *((999, n) for n in range(200, 500)),
    ]
    edges += [(rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(110)] + [
        (7, 7),
        (1, 0),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(spark.createDataFrame(edges, "x long, y long"))
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_handles_edge_case_rows_and_skewed_group_without_broadcasts(spark):
    long_text = generate_text("long", 3000)
    short_text = generate_text("other", 40)
    copies = [(n, long_text) for n in range(100, 130)] + [
        (99, long_text.upper() + " more"),
        (None, long_text),
    ]
    rows = [
        (3, None),
        (2, ""),
        (4, " \n"),
        (7, short_text),
        (7, short_text),
        (7, "same id"),
        (None, "no id"),
        *copies,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    with without_broadcasts(spark):
        groups = near_duplicate_groups(docs).drop("fingerprint")
        assert_rows_equal(
            groups,
            [
                (3, 2),
                (2, 2),
                (4, 2),
                *[(7, 7)] * 3,
                (None, None),
                *((n, 99) for n, _ in copies),
            ],
        )
        expected = [
            (2, ""),
            (7, short_text),
            (7, "same id"),
            (None, "no id"),
            copies[-2],
        ]
        assert_rows_equal(
            drop_near_duplicates(docs),
            with_clashing_columns(documents(spark, expected)),
        )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    simhashes = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]
    expected = [
        (n, f"{simhashes[n]:016x}", root)
        for n, root in reference_connected_components(simhashes, edges).items()
    ]
    assert edges
    assert_rows_equal(near_duplicates(spark, data_dir), expected)
