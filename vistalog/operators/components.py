"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and its lineage cut.

    Uses the checkpoint folder of the session, which all executors share, so
    that the rows survive the loss of an executor.  Without such a folder the
    rows are kept in memory and recomputed when lost.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint()
    kept = df.persist()
    kept.count()
    return kept


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``a, b``.

    ``component`` is the smallest node reachable, the node itself included.
    Alternates two steps until the edges stay as they are: every node hands
    its larger neighbours to the smallest one, then its smaller neighbours.
    Chains shrink by about half each time, so the number of passes grows with
    the logarithm of the longest chain and there is no limit on it.  A node
    with very many neighbours is one row of a grouping that combines before
    the shuffle; its edges meet that row in a join that can be split.

    Edges with a null end are dropped; an edge from a node to itself makes a
    component of one.  Nodes may be of any type with an order.
    """
    edges = settle(edges.select("a", "b").dropna().select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    alone, pairs = edges.filter("u = v"), edges.filter("u > v")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        met = larger.join(smallest, "u")
        pairs = settle(
            met.filter("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v")))
            .distinct()
        )
        found = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first()
        if found == state:
            break
        state = found
    roots = pairs.select(F.col("v").alias("u"), "v").distinct()
    return pairs.unionByName(roots).unionByName(alone).groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
