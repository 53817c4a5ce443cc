"""Cheapest chains of edges between the nodes of a directed graph with costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from railsight.session import checkpoint_root


def cheapest_chains(edges: DataFrame) -> DataFrame:
    """The lowest cost of any chain between two nodes, with the fewest legs at that cost: (src, dst, cost, legs).

    ``edges`` has one row (src, dst, cost) for each pair of different nodes,
    with whole costs of 0 or more. Only chains that cost less than the dearest edge
    from their source are followed, since no other can beat an edge.

    Each round lengthens the chains that the last one found or made cheaper by
    one edge, until none gets cheaper. Rounds are checkpointed, and work grows
    with the pairs of nodes, not with the rows that the edges were made from.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst", F.col("cost").cast("bigint").alias("cost")).checkpoint(eager=True)
    dearest = edges.groupBy("src").agg(F.max("cost").alias("dearest"))
    following = edges.select(F.col("src").alias("dst"), F.col("dst").alias("to"), F.col("cost").alias("more"))
    chain = F.struct("cost", "legs")
    best = edges.withColumn("legs", F.lit(1))
    latest = best.join(dearest, "src")
    while True:
        found = (latest.join(following, "dst").where("src <> to and cost + more < dearest")
                 .groupBy("src", F.col("to").alias("dst"), "dearest")
                 .agg(F.min(F.struct((F.col("cost") + F.col("more")).alias("cost"), (F.col("legs") + 1).alias("legs"))).alias("new")))
        known = best.select("src", "dst", chain.alias("known"))
        latest = (found.join(known, ["src", "dst"], "left").where("known is null or new < known")
                  .select("src", "dst", "new.*", "dearest").checkpoint(eager=True))
        if latest.isEmpty():
            return best
        best = (best.unionByName(latest.drop("dearest")).groupBy("src", "dst").agg(F.min(chain).alias("own"))
                .select("src", "dst", "own.*").checkpoint(eager=True))
