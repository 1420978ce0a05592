"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``) that is not the smallest of its component.

    Every node is hung below the smallest node it sees, first for its larger and then for its smaller
    neighbours, until nothing changes; the number of passes grows with the logarithm of the longest chain.
    Each pass is checkpointed, so a lost executor repeats one pass at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    tree = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = mark(tree)
    while True:
        both = tree.union(tree.select("b", "a"))
        # Materialised first, so that a node with very many links can be split in the join.
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low")).checkpoint()
        wide = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        lowest = wide.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        below = wide.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tree = below.union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        before, state = state, mark(tree)
        if before == state:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("root"))


def mark(tree: DataFrame) -> tuple:
    """A number of rows and a hash of them, equal for equal tables."""
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
