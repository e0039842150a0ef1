"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxroll.session import materialize

#: Links up to which the smallest neighbours of all nodes (two numbers each, some 30 MB) are sent to all executors.
FEW_LINKS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (``a``, ``b``): ``node``, ``component`` (its smallest node).

    Each round ties a node's larger neighbours, then its smaller ones, to the
    smallest node it knows, until nothing changes. That takes about as many
    rounds as the logarithm of the longest path.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        known = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(F.broadcast(known) if few else known, "a").withColumn("least", F.least("a", "least"))

    def tie(edges: DataFrame) -> DataFrame:
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = smallest(edges.select(F.inline(ends))).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lower = smallest(larger.where("a > b"))
        own = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        return lower.select(F.inline(own)).where("a > b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = materialize(edges), None
    while before != (before := mark(edges)):
        few = before[0] <= FEW_LINKS
        edges = materialize(tie(edges))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
