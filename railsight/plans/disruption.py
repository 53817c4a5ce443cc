"""Where and when the service broke down, and delay figures at every level for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from railsight.functions import mean_rounded, month_label, time_seconds
from railsight.functions.expressions import round_ratio
from railsight.plans import sqltext as sq
from railsight.plans.base import DELAYED, count_status, delay_col, is_status

CUBE_COLUMNS = {"all_months": "month_of_purchase", "all_stations": "departure_station", "all_classes": "ticket_class"}


def disruption_episodes(tickets: DataFrame, times_usual: int = 2, min_delayed: int = 2) -> DataFrame:
    """Unbroken runs of hours in which a station's tickets were delayed over ``times_usual`` times its usual share.

    A ticket counts once, in the hour of its scheduled arrival. Tickets shrink
    to one row per station and hour before any window runs, so a busy station
    costs no more than the hours it has been open.
    """
    hour = F.datediff("date_of_journey", F.lit("1970-01-01")) * 24 + F.floor(time_seconds("arrival_time") / 3600)
    hours = (tickets.select("transaction_id", "departure_station", hour.cast("int").alias("hour"), "journey_status").distinct()
             .where("departure_station is not null and hour is not null").groupBy("departure_station", "hour")
             .agg(F.count(F.lit(1)).alias("n"), count_status(DELAYED).alias("delayed")))
    station = Window.partitionBy("departure_station")
    usual = hours.withColumns({"_n": F.sum("n").over(station), "_delayed": F.sum("delayed").over(station)})
    disrupted = usual.where(F.col("delayed") * F.col("_n") > times_usual * F.col("_delayed") * F.col("n"))
    run = F.col("hour") - F.row_number().over(station.orderBy("hour"))
    at = lambda h: F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, {h})")
    return (disrupted.withColumn("run", run).groupBy("departure_station", "run")
            .agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("n").alias("ticket_count"),
                 F.sum("delayed").alias("delayed_count"))
            .where(F.col("delayed_count") >= min_delayed)
            .select("departure_station", at("first").alias("started_at"), at("last + 1").alias("ended_at"),
                    "ticket_count", "delayed_count"))


def punctuality_cube(tickets: DataFrame) -> DataFrame:
    """Tickets, revenue and delays for every subset of purchase month, departure station and class.

    The flags tell a column that is not grouped by from a null value. Tickets
    are aggregated once to the finest level, and only those few rows are
    repeated for the eight groupings.
    """
    late = F.when(is_status(DELAYED), delay_col(wrap_midnight=True))
    finest = tickets.withColumn("month_of_purchase", month_label("date_of_purchase")).groupBy(*CUBE_COLUMNS.values()).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"), count_status(DELAYED).alias("delayed"),
        F.sum(late).alias("late"), F.count(late).alias("timed"))
    cube = finest.cube(*CUBE_COLUMNS.values()).agg(
        *((F.grouping(c) == 1).alias(flag) for flag, c in CUBE_COLUMNS.items()), F.sum("n").alias("ticket_count"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"), F.sum("delayed").alias("delayed_count"),
        F.sum("late").alias("late"), F.sum("timed").alias("timed"))
    return cube.select(
        *CUBE_COLUMNS, *CUBE_COLUMNS.values(), "ticket_count", "revenue", "delayed_count",
        round_ratio("delayed_count", "ticket_count", 2, multiplier=100).cast("decimal(5,2)").alias("delay_pct"),
        mean_rounded("late", "timed").alias("avg_delay"))


# Reference statements (DuckDB).
DISRUPTION_EPISODES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM rail_tickets),
h AS (SELECT departure_station, date_diff('day', DATE '1970-01-01', date_of_journey) * 24 + {sq.secs('arrival_time')} // 3600 AS hour,
        count(*) AS n, count(*) FILTER (journey_status = 'Delayed') AS d
      FROM t WHERE departure_station IS NOT NULL AND date_of_journey IS NOT NULL AND {sq.secs('arrival_time')} IS NOT NULL
      GROUP BY 1, 2),
s AS (SELECT departure_station, sum(n) AS n, sum(d) AS d FROM h GROUP BY 1),
x AS (SELECT h.*, hour - row_number() OVER (PARTITION BY h.departure_station ORDER BY hour) AS run
      FROM h JOIN s ON s.departure_station = h.departure_station WHERE h.d * s.n > 2 * s.d * h.n)
SELECT departure_station, TIMESTAMP '1970-01-01' + to_hours(min(hour)::INTEGER) AS started_at,
  TIMESTAMP '1970-01-01' + to_hours(max(hour)::INTEGER + 1) AS ended_at, sum(n)::BIGINT AS ticket_count,
  sum(d)::BIGINT AS delayed_count
FROM x GROUP BY departure_station, run HAVING sum(d) >= 2
"""

_LATE = f"CASE WHEN journey_status = 'Delayed' THEN {sq.wrapped_delay()} END"
PUNCTUALITY_CUBE_SQL = f"""
WITH t AS (SELECT *, {sq.month('date_of_purchase')} AS month_of_purchase, {_LATE} AS late FROM rail_tickets)
SELECT grouping(month_of_purchase) = 1 AS all_months, grouping(departure_station) = 1 AS all_stations,
  grouping(ticket_class) = 1 AS all_classes, month_of_purchase, departure_station, ticket_class,
  count(*) AS ticket_count, sum(price) AS revenue, count(*) FILTER (journey_status = 'Delayed') AS delayed_count,
  {sq.rr("100 * count(*) FILTER (journey_status = 'Delayed')", 'count(*)')} AS delay_pct,
  {sq.rr('sum(late)', 'count(late)')} AS avg_delay
FROM t GROUP BY CUBE (month_of_purchase, departure_station, ticket_class)
"""
