"""Connected components of an edge table.

Edges are rewritten until every component is a star around its least node.
One pass links each node's larger neighbours to the least node it sees (large
star), the next links its smaller neighbours there (small star). Both keep the
components and never add edges, and a chain shrinks by a constant factor each
pass, so the number of passes grows with the logarithm of the longest chain.
The loop ends when a pass changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("_m"))
    moved = (edges.join(least, "a").where(F.col("b") != F.col("_m"))
             .select(F.col("b").alias("a"), F.col("_m").alias("b")))
    return moved.unionByName(least.select("a", F.col("_m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every node that has a link; root is the least node of its component.

    ``edges`` links the values of two columns of one orderable type. Links
    with a NULL end, of a node to itself, and repeated links change nothing.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("_l"), F.col(right).alias("_r")).where("_l <> _r")
    # Every edge is held once, as (larger node, smaller node).
    state = pairs.select(F.greatest("_l", "_r").alias("a"), F.least("_l", "_r").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        digest = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a"))).first()
        if digest == seen or digest[0] == 0:
            break
        seen = digest
        state = _small_star(_large_star(state)).checkpoint()
    roots = state.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
