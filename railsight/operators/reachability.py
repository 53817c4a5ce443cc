"""Shortest chain length between all connected pairs of a directed graph.

Breadth-first search as repeated joins: each round extends the paths found
in the previous round by one edge and keeps only pairs not reached before.
The loop runs once per path length (at most the number of nodes) and each
round's result is checkpointed to the shared checkpoint folder, so the plan
of round k does not carry the lineage of rounds 1..k-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railsight.session import checkpoint_root


def shortest_hops(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst",
                  max_rounds: int | None = None) -> DataFrame:
    """All (origin, destination, min_legs) with destination reachable from origin.

    ``edges`` holds one row per directed edge (duplicates are removed here);
    self-loops are ignored and no pair has origin equal to destination.
    """
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("_a"), F.col(dst).alias("_b")) \
        .filter(F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") != F.col("_b"))) \
        .distinct().checkpoint(eager=True)
    reached = e.select(F.col("_a").alias("origin"), F.col("_b").alias("destination"),
                       F.lit(1).alias("min_legs")).checkpoint(eager=True)
    frontier = reached
    legs = 1
    while max_rounds is None or legs < max_rounds:
        legs += 1
        step = frontier.join(e, frontier["destination"] == e["_a"]).select(
            F.col("origin"), F.col("_b").alias("destination")).filter(F.col("origin") != F.col("destination"))
        new = step.distinct().join(reached.select("origin", "destination"), ["origin", "destination"], "left_anti") \
            .withColumn("min_legs", F.lit(legs)).checkpoint(eager=True)
        if new.isEmpty():
            break
        reached = reached.unionByName(new).checkpoint(eager=True)
        frontier = new
    return reached
