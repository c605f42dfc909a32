"""Reachability in a directed graph stored as an edge list of `source` and `target` node names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length

from tallymill.operators.joins import join_using
from tallymill.operators.selection import union_all
from tallymill.session import create_local_dataframe
from tallymill.workspace import checkpoint, checkpoint_with_metric

BROADCAST_THRESHOLD_BYTES = 32 << 20

_BYTES_PER_ROW = 48
# Union and checkpoint the BFS levels beyond this count to keep query plans small in deep searches.
_LEVELS_PER_PLAN = 10


def find_reachable_nodes(
    edges: DataFrame, start: str, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Return each `node` reachable from `start`, with its shortest distance `hops` and predecessor `via`.

    Runs a breadth-first search with no depth limit, checkpointing only the newly visited nodes at each level.
    Ties for `via` resolve to the smallest name. The frontier is broadcast if its estimated size fits within
    `broadcast_bytes`; otherwise it is shuffled, with skewed source keys salted.
    """
    edges = checkpoint(edges.select("source", "target").dropna().distinct())
    frontier = create_local_dataframe(
        edges.sparkSession, [(start, 0, None)], "node string, hops int, via string"
    )
    levels = []
    hops = 0
    frontier_bytes = len(start) + _BYTES_PER_ROW
    while frontier_bytes:
        levels.append(frontier)
        if len(levels) > _LEVELS_PER_PLAN:
            levels = [checkpoint(union_all(*levels).hint("rebalance"))]
        sources = frontier.select(col("node").alias("source"))
        if frontier_bytes <= broadcast_bytes:
            out_edges = edges.join(broadcast(sources), "source", "semi")
        else:
            out_edges = join_using(edges, sources, "source", spread_by="target")
        hops += 1
        neighbors = (
            out_edges.groupBy("target")
            .agg(lit(hops), F.min("source"))
            .toDF("node", "hops", "via")
        )
        unvisited = neighbors.join(union_all(*levels), "node", "anti")
        frontier, frontier_bytes = checkpoint_with_metric(
            unvisited, F.sum(octet_length("node") + _BYTES_PER_ROW)
        )
    return union_all(*levels).filter(col("hops") > 0)
