import random

import pytest

from tallymill.operators.graph import BROADCAST_THRESHOLD_BYTES, find_reachable_nodes
from tests.support import assert_rows_equal


def search(edges, start):
    visited, frontier, hops = {start: None}, {start}, 0
    while frontier:
        hops += 1
        discovered = {
            v: (v, hops, u)
            for u, v in sorted(edges, reverse=True)
            if u in frontier and v not in visited
        }
        visited |= discovered
        frontier = set(discovered)
    return [row for row in visited.values() if row]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0])
def test_reachable_nodes_match_reference_bfs_on_cycles_and_long_path(
    spark, broadcast_bytes
):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(150)]
    edges += [("n0", "c0"), ("c11", "n0"), ("n0", "n0")] + [
        (f"c{n}", f"c{n + 1}") for n in range(11)
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], ("n0", None)], "source string, target string"
    )
    assert_rows_equal(
        find_reachable_nodes(edges_df, "n0", broadcast_bytes), search(edges, "n0")
    )


def test_unknown_start_node_returns_no_rows(spark):
    assert_rows_equal(
        find_reachable_nodes(
            spark.createDataFrame([("a", "b")], "source string, target string"), "z"
        ),
        [],
    )
