"""Fares that stand out from what a route usually costs, and routes that are cheaper in parts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from railsight.functions import mean_rounded
from railsight.operators.chains import cheapest_chains
from railsight.operators.quantiles import lower_quantiles

FARE_GROUP = ["departure_station", "arrival_destination", "ticket_class", "ticket_type"]


def fare_outliers(tickets: DataFrame, times_usual: int = 10, min_group: int = 5) -> DataFrame:
    """Tickets priced over ``times_usual`` times the lower median of their route, class and ticket type.

    A ticket counts once, and groups of fewer than ``min_group`` tickets or
    with a usual price of zero are not judged. Medians come from counts per
    price, so no task holds a busy route's tickets.

    Usual prices are sent to the tickets, which stay where they are. Only
    groups with an outlier send theirs, so there is at most one for each
    route, class and type, however many tickets are sold.
    """
    priced = tickets.select("transaction_id", *FARE_GROUP, "price").where("price is not null")
    exceeds = lambda price: F.col(price) > times_usual * F.col("usual_price")
    usual = (lower_quantiles(priced.distinct(), FARE_GROUP, "price", {"usual_price": 0.5, "highest": 1}, count_col="group_size")
             .where((F.col("usual_price") > 0) & (F.col("group_size") >= min_group) & exceeds("highest")))
    same = reduce(lambda a, b: a & b, (F.col(f"t.{c}").eqNullSafe(F.col(f"u.{c}")) for c in FARE_GROUP))
    return (priced.alias("t").join(F.broadcast(usual).alias("u"), same & exceeds("price"))
            .select("t.*", "usual_price", "group_size").distinct())


def route_fares(tickets: DataFrame) -> DataFrame:
    """The mean Standard price of each route between two different stations: (src, dst, fare).

    Station names count without surrounding spaces and in lower case. Routes
    without a price, or with a mean below zero, are left out.
    """
    name = lambda c: F.lower(F.trim(c))
    return (tickets.where("ticket_class = 'Standard' and price is not null")
            .groupBy(name("departure_station").alias("src"), name("arrival_destination").alias("dst"))
            .agg(mean_rounded(F.sum("price"), F.count("price"), input_scale=2).alias("fare"))
            .where("src <> dst and fare >= 0"))


def split_ticket_savings(tickets: DataFrame) -> DataFrame:
    """Routes on which tickets for parts of the way cost less than the direct one, with the cheapest split."""
    fares = route_fares(tickets)
    chains = cheapest_chains(fares.select("src", "dst", (F.col("fare") * 100).alias("cost")))
    direct = fares.select("src", "dst", F.col("fare").alias("direct_fare"))
    split = (F.col("cost") / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)")
    return (chains.where("legs > 1").withColumn("split_fare", split).join(direct, ["src", "dst"])
            .where("split_fare < direct_fare")
            .select(F.col("src").alias("departure_station"), F.col("dst").alias("arrival_destination"), "direct_fare",
                    "split_fare", (F.col("direct_fare") - F.col("split_fare")).cast("decimal(18,2)").alias("saving"), "legs"))


# Reference statement (DuckDB).
FARE_OUTLIERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM rail_tickets WHERE price IS NOT NULL),
r AS (SELECT *, row_number() OVER (w ORDER BY price) AS k, count(*) OVER w AS group_size FROM t
      WINDOW w AS (PARTITION BY departure_station, arrival_destination, ticket_class, ticket_type)),
u AS (SELECT *, max(CASE WHEN k = (group_size + 1) // 2 THEN price END) OVER
        (PARTITION BY departure_station, arrival_destination, ticket_class, ticket_type) AS usual_price FROM r)
SELECT transaction_id, departure_station, arrival_destination, ticket_class, ticket_type, price, usual_price, group_size
FROM u WHERE usual_price > 0 AND group_size >= 5 AND price > 10 * usual_price
"""
