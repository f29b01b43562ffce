"""Connected components of a graph, by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
of any length converges in a logarithmic number of steps, and the edge count never grows. No single
task has to hold a whole component or all the edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import explode_labelled_rows
from gustline.operators.spreading import salt, salted_join
from gustline.sources.scratch import IterationState


def _min_root_per_node(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with the smallest node that the root points to, if any."""
    joined = salted_join(
        edges, _min_root_per_node(edges, "root"), salt("node"), "left", ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        salted_join(
            edges, _min_root_per_node(edges, "node"), salt("root"), keys=["node"]
        )
        .select(new_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = {side: {"id": F.col(side)} for side in ("node", "root")}
    return (
        edges.select(explode_labelled_rows("side", endpoints))
        .groupBy("id")
        .agg(
            F.count("*").alias("n_edges"),
            F.bool_or(F.col("side") == "node").alias("points"),
        )
        .filter(F.col("points") & (F.col("n_edges") > 1))
        .isEmpty()
    )


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    state = IterationState(links.sparkSession, "components")
    edges = state.advance(
        links.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _has_converged(edges):
        edges = state.advance(_small_star(_large_star(edges)))
    return edges
