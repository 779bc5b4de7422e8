"""Connected components of an undirected graph held as an edge DataFrame.

Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): in each
round every node is replaced by the neighbour with the smallest random rank, or stays if its own is
smaller, and edges inside the merged nodes vanish. A constant share of the nodes goes in every round,
however long the paths in the graph are. Each round is written to the shared folder, so the plan does not grow,
a lost executor repeats one round at most, and a node with very many edges is a hot join key of stored tables,
which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from revlens.storage import stored

MAX_ROUNDS = 200


def components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``src``, ``dst``).

    ``component`` is the smallest node of the node's component in the columns' own ordering.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    current = stored(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "graph-edges")
    labels = None
    for number in range(max_rounds):
        if current.isEmpty():
            break
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(number)).alias("rank"), F.col(node).alias("node"))
        both = current.select(F.col("src").alias("node"), rank("dst").alias("other")).unionByName(current.select(F.col("dst").alias("node"), rank("src").alias("other")))
        nearest = both.groupBy("node").agg(F.min("other").alias("other"))
        chosen = stored(nearest.select("node", F.least("other", rank("node"))["node"].alias("into")), "graph-merges")
        moved = current.join(chosen.toDF("src", "a"), "src").join(chosen.toDF("dst", "b"), "dst").filter(F.col("a") != F.col("b"))
        current = stored(moved.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct(), "graph-edges")
        labels = chosen if labels is None else stored(_renamed(labels, chosen), "graph-labels")
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    if labels is None:
        return nodes.select("node", F.col("node").alias("component"))
    smallest = stored(labels.groupBy("into").agg(F.min("node").alias("component")), "graph-components")
    named = labels.join(smallest, "into").select("node", "component")
    return nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _renamed(labels: DataFrame, chosen: DataFrame) -> DataFrame:
    """``labels`` after the nodes that they point to were merged further."""
    further: Column = F.coalesce("further", "into").alias("into")
    return labels.join(chosen.toDF("into", "further"), "into", "left").select("node", further)
