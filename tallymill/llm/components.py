"""Connected components of an undirected graph with numeric node ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from tallymill.llm.lookups import Lookup
from tallymill.workspace import checkpoint_with_metric


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node id in its component.

    Roots have no output row of their own. In each iteration, every node takes its smallest neighbour as its parent.
    The edge to the parent is redirected to the grandparent (pointer jumping), and every other edge is redirected to
    the parents of its endpoints. This preserves the components, never adds edges and halves every path until only
    star graphs remain. No task collects a node's neighbours: parents are computed by aggregation, and joins on
    high-degree nodes are broadcast or salted.
    """
    src, dst = (input_edges[name] for name in input_edges.columns)
    edges, num_changed = _checkpoint_edges(
        input_edges.select(src.alias("a"), dst.alias("b"), lit(True).alias("moved"))
    )
    while num_changed:
        parents = Lookup.of(edges.groupBy("high").agg(F.min("low").alias("parent")))
        with_parents = parents.renamed("low", "of_low").join(
            edges, ["low"], "left", spread_by="high"
        )
        with_parents = parents.renamed("high", "of_high").join(
            with_parents, ["high"], "inner", spread_by="low"
        )
        is_parent_edge = col("low") == col("of_high")
        edges, num_changed = _checkpoint_edges(
            with_parents.select(
                when(is_parent_edge, col("high")).otherwise(col("of_high")).alias("a"),
                coalesce("of_low", "low").alias("b"),
                (~is_parent_edge | col("of_low").isNotNull()).alias("moved"),
            )
        )
    return edges.toDF("node", "root")


def _checkpoint_edges(input_edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, checkpoint the deduplicated edges as `high` and `low`, and count the changed edges."""
    endpoints = [greatest("a", "b").alias("high"), least("a", "b").alias("low")]
    distinct_edges = (
        input_edges.filter(col("a") != col("b"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
    edges, num_changed = checkpoint_with_metric(distinct_edges, count_if("moved"))
    return edges.drop("moved"), num_changed
