"""Connected components of a graph of any size, by alternating large-star and small-star.

Both steps hang neighbours onto the least node they know of: large-star the
neighbours above a node, small-star those below it. In the end every component is a
star around its least node. A node of very high degree is met only in grouped
minima and in joins that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionml.session import ensure_checkpoint_dir


#: Edges for each task of a round, so that a small graph doesn't make thousands of files.
EDGES_PER_TASK = 200_000


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the least v of its u."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_least(both).filter("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges lead downwards here, as large-star leaves them."""
    hung = _with_least(edges)
    return (hung.filter("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(hung.select("u", F.col("least").alias("v"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its least node.

    ``edges`` has two columns of one ordered type. Loops, repeated edges and edges
    with a null end are ignored; no edges give an empty result. Each round writes
    its edges to the session's checkpoint folder, so lost executors cost one round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    u, v = (F.col(f"`{c}`") for c in edges.columns)
    current = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).filter(
        u.isNotNull() & v.isNotNull() & (u != v)).distinct().checkpoint()
    state = None
    while True:
        digest = current.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v"))).first()
        current = current.coalesce(digest.n // EDGES_PER_TASK + 1)
        if digest == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct())
        state, current = digest, _small_star(_large_star(current)).checkpoint()
