"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored


def _nearest_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours to the least node of their neighbourhood; one half of the star contraction.

    With ``larger_only`` a node hands its larger neighbours to that minimum, otherwise its smaller ones and itself.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``); a component is named by its least node.

    Large-star and small-star contraction: the number of edges never grows, and a node with very many neighbours is
    only aggregated and joined, never gathered. Loops and repeated edges are ignored; nulls are not nodes.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct())
    state = None
    while True:
        row = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(row) == state or not row[0]:
            break
        state = tuple(row)
        current = stored(_nearest_minimum(_nearest_minimum(current, True), False))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
