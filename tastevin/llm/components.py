"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tastevin.llm.lookups import coalesce_by_cores, prepare_aggregate_lookup
from tastevin.runtime import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Self-loops and edges with a null endpoint are ignored.
    The iteration count is logarithmic in the length of the longest path. Neighbours are only ever
    aggregated to their minimum, so no task holds an entire component. The result is ready to be
    joined as a lookup table.
    """
    src, dst = col("one"), col("other")
    pairs = pairs.toDF("one", "other").filter(src != dst)
    edges = pairs.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        edges = coalesce_by_cores(materialize(edges.distinct()))
        n_nodes, n_unconverged = _get_convergence_counts(edges)
        if not n_unconverged:
            return prepare_aggregate_lookup(edges, n_nodes)
        edges = _small_star(_large_star(edges, n_nodes), n_nodes)


def _get_convergence_counts(edges: DataFrame) -> tuple[int, int]:
    """Count the nodes with a smaller neighbour, and how many of those have a degree above 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return (
        degrees.filter("points = 1")
        .selectExpr("count(*)", "count_if(degree > 1)")
        .first()
    )


def _get_min_neighbors(edges: DataFrame, n_nodes: int) -> DataFrame:
    return prepare_aggregate_lookup(
        edges.groupBy("node").agg(F.min("root").alias("least")), n_nodes
    )


def _large_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _get_min_neighbors(edges, n_nodes).toDF("root", "least"), "root", "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_get_min_neighbors(edges, n_nodes), "node")
    return joined.select(new_src.alias("node"), col("least").alias("root"))
