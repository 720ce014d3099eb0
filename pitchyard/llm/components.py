"""Connected components of a graph that is only ever held as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchyard.llm.tables import written


def _ranked(column: str, turn: int) -> Column:
    """A node with its random rank of this turn in front."""
    return F.struct(F.xxhash64(F.lit(turn), F.col(column)).alias("rank"), F.col(column).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges`` (src, dst) that has a neighbour.

    Nodes are connected exactly if their roots are equal.  Each turn merges
    every node into the lowest-ranked node of its neighbourhood, with new
    random ranks each time, and keeps the edges between merged nodes: chains
    shrink by a constant share per turn, so long chains take logarithmically
    many turns.  A node with very many neighbours is one partially aggregated
    minimum, never a gathered list.  Loops, repeated edges and edges without
    one end are allowed and add nothing; an empty graph has no rows.
    """
    left = written(edges.select("src", "dst").where("src <> dst").distinct(), "edges")
    merges: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(merges)
        both = left.unionAll(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.min(_ranked("dst", turn)).alias("best"))
        merge = written(
            lowest.select(
                F.col("src").alias("node"),
                F.least(_ranked("src", turn), F.col("best"))["node"].alias("root"),
            ),
            "merge",
        )
        merges.append(merge)
        moved = (
            left.join(merge.select(F.col("node").alias("src"), F.col("root").alias("new_src")), "src")
            .join(merge.select(F.col("node").alias("dst"), F.col("root").alias("new_dst")), "dst")
            .where("new_src <> new_dst")
        )
        left = written(
            moved.select(
                F.least("new_src", "new_dst").alias("src"), F.greatest("new_src", "new_dst").alias("dst")
            ).distinct(),
            "edges",
        )
    if not merges:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = merges.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
