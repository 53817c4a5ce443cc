"""The station network implied by the routes that appear in tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railsight.operators.reachability import shortest_hops


def route_legs(tickets: DataFrame) -> DataFrame:
    """Distinct directed legs (departure, arrival) with both ends known and different."""
    return tickets.select("departure_station", "arrival_destination").filter(
        F.col("departure_station").isNotNull() & F.col("arrival_destination").isNotNull()
        & (F.col("departure_station") != F.col("arrival_destination"))).distinct()


def reachable_stations(spark: SparkSession, tickets: DataFrame) -> DataFrame:
    """Every station reachable from each station by chaining legs, with the fewest legs."""
    hops = shortest_hops(spark, route_legs(tickets), "departure_station", "arrival_destination")
    return hops.select("origin", "destination", F.col("min_legs").cast("int"))


# Reference statement (DuckDB): breadth-first search as a recursive query,
# bounded by the number of stations.
REACHABLE_STATIONS_SQL = """
WITH RECURSIVE legs AS (
  SELECT DISTINCT departure_station AS a, arrival_destination AS b FROM rail_tickets
  WHERE departure_station IS NOT NULL AND arrival_destination IS NOT NULL AND departure_station <> arrival_destination
), walk(origin, destination, n) AS (
  SELECT a, b, 1 FROM legs
  UNION
  SELECT w.origin, l.b, w.n + 1 FROM walk w JOIN legs l ON w.destination = l.a
  WHERE w.n < (SELECT count(DISTINCT s) FROM (SELECT a AS s FROM legs UNION SELECT b FROM legs))
)
SELECT origin, destination, CAST(min(n) AS INTEGER) AS min_legs FROM walk
WHERE origin <> destination GROUP BY 1, 2
"""
