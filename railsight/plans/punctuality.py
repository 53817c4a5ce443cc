"""Delay and punctuality analyses.

Delay minutes come from the two arrival time texts of a ticket (see
``delay_col``). Rates are counts of exact status labels over all rows of a
group; means are exact sums over counts rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railsight.functions import (
    day_type,
    mean_rounded,
    month_label,
    pct_text,
    weekday_name,
)
from railsight.functions.expressions import WEEKDAY_ORDER, order_in
from railsight.operators import previous_row_change, sort_key, top_k, with_grand_totals
from railsight.operators.quantiles import lower_quantiles
from railsight.plans import sqltext as sq
from railsight.plans.base import CANCELLED, DELAYED, ON_TIME, count_status, delay_col, delayed_only


def _delay_aggs(prefix: str = "_d", wrap_midnight: bool = False):
    d = delay_col(wrap_midnight)
    return [F.sum(d).alias(f"{prefix}s"), F.count(d).alias(f"{prefix}n")]


def _delay_mean(prefix: str = "_d") -> F.Column:
    return mean_rounded(f"{prefix}s", f"{prefix}n")


def top_delay_stations(tickets: DataFrame, k: int = 5, wrap_midnight: bool = False) -> DataFrame:
    """The k departure stations with the highest mean delay among delayed journeys."""
    stations = delayed_only(tickets).groupBy("departure_station").agg(*_delay_aggs(wrap_midnight=wrap_midnight))
    means = stations.select("departure_station", _delay_mean().alias("avg_time_diff"))
    order = [sort_key("avg_time_diff", True), sort_key("departure_station")]
    return top_k(means, k, order, "avg_time_diff_ranked")


def delay_rate_by_class(tickets: DataFrame) -> DataFrame:
    """Share of delayed tickets per ticket class and purchase month, every status counted."""
    groups = tickets.groupBy("ticket_class", month_label("date_of_purchase").alias("per_month")).agg(
        F.count(F.lit(1)).alias("journey_count"), count_status(DELAYED).alias("delayed_journey"))
    return groups.withColumn("prc_ratio", pct_text("delayed_journey", "journey_count"))


def delay_rate_by_journey_month(tickets: DataFrame) -> DataFrame:
    """Share of delayed tickets per ticket class and travel month."""
    groups = tickets.groupBy("ticket_class", month_label("date_of_journey").alias("journey_month")).agg(
        F.count(F.lit(1)).alias("journey_count"), count_status(DELAYED).alias("delayed_journey"))
    return groups.withColumn("prc_ratio", pct_text("delayed_journey", "journey_count"))


def delay_by_reason(tickets: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Mean delay per stated reason among delayed journeys; a null reason is a group."""
    groups = delayed_only(tickets).groupBy("reason_for_delay").agg(*_delay_aggs(wrap_midnight=wrap_midnight))
    return groups.select("reason_for_delay", _delay_mean().alias("avg_time_diff"))


def punctuality_by_day_type(tickets: DataFrame) -> DataFrame:
    """Total, on-time and delayed counts for weekday and weekend journeys."""
    groups = tickets.groupBy(day_type("date_of_journey").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("journey_count"),
        count_status(ON_TIME).alias("on_time_journey"),
        count_status(DELAYED).alias("delayed_journey"),
    )
    return groups.orderBy("day_of_week")


def delay_by_weekday(tickets: DataFrame) -> DataFrame:
    """Mean delay per journey weekday over all tickets, null day first, then Monday to Sunday."""
    groups = tickets.groupBy(weekday_name("date_of_journey").alias("day_of_week")).agg(*_delay_aggs())
    return groups.select("day_of_week", _delay_mean().alias("avg_time_diff")) \
        .orderBy(order_in("day_of_week", WEEKDAY_ORDER))


def overall_delay_rate(tickets: DataFrame) -> DataFrame:
    """Share of all tickets whose journey was delayed."""
    agg = tickets.agg(F.count(F.lit(1)).alias("journey_count"), count_status(DELAYED).alias("delayed_journey"))
    return agg.withColumn("prc_ratio", pct_text("delayed_journey", "journey_count"))


def overall_avg_delay(tickets: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Mean delay over all delayed journeys; one row even for an empty table."""
    agg = delayed_only(tickets).agg(*_delay_aggs(wrap_midnight=wrap_midnight))
    return agg.select(_delay_mean().alias("avg_time_diff"))


def route_punctuality(tickets: DataFrame) -> DataFrame:
    """On-time share of tickets per directed route."""
    routes = tickets.groupBy("departure_station", "arrival_destination").agg(
        F.count(F.lit(1)).alias("journey_count"), count_status(ON_TIME).alias("on_time_journey"))
    return routes.withColumn("prc_ratio", pct_text("on_time_journey", "journey_count"))


def top_delay_routes(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The k directed routes with the highest mean delay among delayed journeys."""
    routes = delayed_only(tickets).groupBy("departure_station", "arrival_destination").agg(
        F.count(F.lit(1)).alias("delayed_count"), *_delay_aggs())
    means = routes.select("departure_station", "arrival_destination", "delayed_count",
                          _delay_mean().alias("avg_time_diff"))
    order = [sort_key("avg_time_diff", True), sort_key("departure_station"), sort_key("arrival_destination")]
    return top_k(means, k, order, "rank")


def weekday_delay_by_station(tickets: DataFrame) -> DataFrame:
    """Mean delay per departure station and journey weekday over all tickets."""
    groups = tickets.groupBy("departure_station", weekday_name("date_of_journey").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("ticket_count"), *_delay_aggs())
    return groups.select("departure_station", "day_of_week", "ticket_count", _delay_mean().alias("avg_time_diff"))


def delay_reason_share(tickets: DataFrame) -> DataFrame:
    """How delayed journeys divide among stated reasons, as counts and shares.

    Reasons are free text, so there can be very many; their total is a query
    of one row, and no task holds them all.
    """
    delayed = delayed_only(tickets)
    total = delayed.agg(F.count(F.lit(1))).scalar()
    groups = (delayed.groupBy("reason_for_delay").agg(F.count(F.lit(1)).alias("delayed_count"))
              .withColumn("_all", total))
    return groups.select("reason_for_delay", "delayed_count", pct_text("delayed_count", "_all").alias("share_pct"))


def cancellation_rate_by_route(tickets: DataFrame) -> DataFrame:
    """Share of tickets on cancelled journeys per directed route."""
    routes = tickets.groupBy("departure_station", "arrival_destination").agg(
        F.count(F.lit(1)).alias("journey_count"), count_status(CANCELLED).alias("cancelled_count"))
    return routes.withColumn("prc_ratio", pct_text("cancelled_count", "journey_count"))


def station_delay_rank_by_month(tickets: DataFrame, k: int = 3) -> DataFrame:
    """The k departure stations with the highest mean delay in each purchase month."""
    cells = delayed_only(tickets).groupBy(
        month_label("date_of_purchase").alias("month_of_purchase"), "departure_station").agg(*_delay_aggs())
    means = cells.select("month_of_purchase", "departure_station", _delay_mean().alias("avg_time_diff"))
    order = [sort_key("avg_time_diff", True), sort_key("departure_station")]
    return top_k(means, k, order, "rank", partition_by=["month_of_purchase"])


def station_delay_outliers(tickets: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Departure stations whose delay rate stands more than ``threshold`` standard errors above the network."""
    stations = tickets.groupBy("departure_station").agg(
        F.count(F.lit(1)).alias("ticket_count"), count_status(DELAYED).alias("_d"))
    stations = with_grand_totals(stations, {"ticket_count": "_all_n", "_d": "_all_d"})
    rate = F.col("_d") / F.col("ticket_count")
    overall = F.col("_all_d") / F.col("_all_n")
    scored = stations.select(
        "departure_station", "ticket_count",
        rate.alias("station_rate"), overall.alias("overall_rate"),
    ).withColumn(
        "z_score",
        F.try_divide(F.col("station_rate") - F.col("overall_rate"),
                     F.sqrt(F.col("overall_rate") * (1 - F.col("overall_rate")) / F.col("ticket_count"))),
    )
    return scored.filter((F.col("overall_rate") > 0) & (F.col("overall_rate") < 1) & (F.col("z_score") > threshold))


def route_delay_trend(tickets: DataFrame) -> DataFrame:
    """Mean delay per directed route and purchase month among delayed journeys, with its change.

    The change is taken on the same route's previous month present in the
    data; a route's first month has no previous value. Rows without a
    purchase date have no month and are left out. The window runs over the
    aggregated (route, month) cells, so a route that holds a large share of
    the tickets still adds only one row per month to its partition.
    """
    cells = delayed_only(tickets).filter(F.col("date_of_purchase").isNotNull()).groupBy(
        "departure_station", "arrival_destination", month_label("date_of_purchase").alias("month_of_purchase")
    ).agg(F.count(F.lit(1)).alias("delayed_count"), *_delay_aggs())
    means = cells.select("departure_station", "arrival_destination", "month_of_purchase", "delayed_count",
                         _delay_mean().alias("avg_time_diff"))
    return previous_row_change(means, [F.col("month_of_purchase").asc()], "avg_time_diff",
                               "previous_avg_time_diff", "avg_time_diff_change",
                               partition_by=["departure_station", "arrival_destination"])


# Delay-length bands in minutes, inclusive bounds; below zero is 'negative'.
DELAY_BANDS = [("0-4", 0, 4), ("5-14", 5, 14), ("15-29", 15, 29), ("30-59", 30, 59), ("60-119", 60, 119)]


def delay_band(minutes: F.Column) -> F.Column:
    expr = F.when(minutes.isNull(), "unknown").when(minutes < 0, "negative")
    for name, lo, hi in DELAY_BANDS:
        expr = expr.when(minutes.between(lo, hi), name)
    return expr.otherwise("120+")


def delay_minutes_histogram(tickets: DataFrame) -> DataFrame:
    """How delayed journeys spread over delay-length bands."""
    bands = delayed_only(tickets).groupBy(delay_band(delay_col()).alias("delay_band")).agg(
        F.count(F.lit(1)).alias("ticket_count"))
    bands = with_grand_totals(bands, {"ticket_count": "_all"})
    return bands.select("delay_band", "ticket_count", pct_text("ticket_count", "_all").alias("share_pct"))


def approx_delay_quantiles_by_station(tickets: DataFrame) -> DataFrame:
    """Median and 95th percentile delay per departure station among delayed journeys.

    Exact lower quantiles from a per-(station, minute) histogram: a busy
    station is spread over many tasks by delay value, and each station's
    window covers only its distinct delay minutes. This meets the rank
    tolerance with zero error.
    """
    rows = delayed_only(tickets).select("departure_station", delay_col().alias("_delay"))
    q = lower_quantiles(rows, ["departure_station"], "_delay", {"median_delay": 0.5, "p95_delay": 0.95},
                        count_col="delay_count")
    return q.select("departure_station", "delay_count", F.col("median_delay").cast("int"),
                    F.col("p95_delay").cast("int"))


# Reference statements (DuckDB).
_D = "journey_status = 'Delayed'"

TOP_DELAY_STATIONS_SQL = f"""
WITH s AS (
  SELECT departure_station, {sq.delay_mean()} AS avg_time_diff
  FROM rail_tickets WHERE {_D} GROUP BY 1
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY avg_time_diff DESC NULLS LAST, departure_station ASC NULLS LAST)
                 AS INTEGER) AS avg_time_diff_ranked FROM s
)
SELECT * FROM r WHERE avg_time_diff_ranked <= 5
"""

DELAY_RATE_BY_CLASS_SQL = f"""
WITH g AS (
  SELECT ticket_class, {sq.month('date_of_purchase')} AS per_month, count(*) AS journey_count,
         count(*) FILTER (WHERE {_D}) AS delayed_journey
  FROM rail_tickets GROUP BY 1, 2
)
SELECT *, {sq.pct('delayed_journey', 'journey_count')} AS prc_ratio FROM g
"""

DELAY_RATE_BY_JOURNEY_MONTH_SQL = f"""
WITH g AS (
  SELECT ticket_class, {sq.month('date_of_journey')} AS journey_month, count(*) AS journey_count,
         count(*) FILTER (WHERE {_D}) AS delayed_journey
  FROM rail_tickets GROUP BY 1, 2
)
SELECT *, {sq.pct('delayed_journey', 'journey_count')} AS prc_ratio FROM g
"""

DELAY_BY_REASON_SQL = f"""
SELECT reason_for_delay, {sq.delay_mean()} AS avg_time_diff FROM rail_tickets WHERE {_D} GROUP BY 1
"""

PUNCTUALITY_BY_DAY_TYPE_SQL = f"""
SELECT CASE WHEN isodow(date_of_journey) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_of_week,
       count(*) AS journey_count, count(*) FILTER (WHERE journey_status = 'On Time') AS on_time_journey,
       count(*) FILTER (WHERE {_D}) AS delayed_journey
FROM rail_tickets GROUP BY 1 ORDER BY 1
"""

DELAY_BY_WEEKDAY_SQL = f"""
SELECT dayname(date_of_journey) AS day_of_week, {sq.delay_mean()} AS avg_time_diff
FROM rail_tickets GROUP BY 1
ORDER BY CASE WHEN day_of_week IS NULL THEN 0 ELSE isodow(min(date_of_journey)) END
"""

OVERALL_DELAY_RATE_SQL = f"""
SELECT count(*) AS journey_count, count(*) FILTER (WHERE {_D}) AS delayed_journey,
       {sq.pct(f"count(*) FILTER (WHERE {_D})", 'count(*)')} AS prc_ratio
FROM rail_tickets
"""

OVERALL_AVG_DELAY_SQL = f"SELECT {sq.delay_mean()} AS avg_time_diff FROM rail_tickets WHERE {_D}"

ROUTE_PUNCTUALITY_SQL = f"""
WITH r AS (
  SELECT departure_station, arrival_destination, count(*) AS journey_count,
         count(*) FILTER (WHERE journey_status = 'On Time') AS on_time_journey
  FROM rail_tickets GROUP BY 1, 2
)
SELECT *, {sq.pct('on_time_journey', 'journey_count')} AS prc_ratio FROM r
"""

TOP_DELAY_ROUTES_SQL = f"""
WITH r AS (
  SELECT departure_station, arrival_destination, count(*) AS delayed_count, {sq.delay_mean()} AS avg_time_diff
  FROM rail_tickets WHERE {_D} GROUP BY 1, 2
), k AS (
  SELECT *, CAST(row_number() OVER (ORDER BY avg_time_diff DESC NULLS LAST, departure_station ASC NULLS LAST,
                                    arrival_destination ASC NULLS LAST) AS INTEGER) AS rank FROM r
)
SELECT * FROM k WHERE rank <= 10
"""

WEEKDAY_DELAY_BY_STATION_SQL = f"""
SELECT departure_station, dayname(date_of_journey) AS day_of_week, count(*) AS ticket_count,
       {sq.delay_mean()} AS avg_time_diff
FROM rail_tickets GROUP BY 1, 2
"""

DELAY_REASON_SHARE_SQL = f"""
WITH g AS (SELECT reason_for_delay, count(*) AS delayed_count FROM rail_tickets WHERE {_D} GROUP BY 1)
SELECT reason_for_delay, delayed_count, {sq.pct('delayed_count', 'sum(delayed_count) OVER ()')} AS share_pct FROM g
"""

CANCELLATION_RATE_BY_ROUTE_SQL = f"""
WITH r AS (
  SELECT departure_station, arrival_destination, count(*) AS journey_count,
         count(*) FILTER (WHERE journey_status = 'Cancelled') AS cancelled_count
  FROM rail_tickets GROUP BY 1, 2
)
SELECT *, {sq.pct('cancelled_count', 'journey_count')} AS prc_ratio FROM r
"""

STATION_DELAY_RANK_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT {sq.month('date_of_purchase')} AS month_of_purchase, departure_station, {sq.delay_mean()} AS avg_time_diff
  FROM rail_tickets WHERE {_D} GROUP BY 1, 2
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_of_purchase
                                    ORDER BY avg_time_diff DESC NULLS LAST, departure_station ASC NULLS LAST)
                 AS INTEGER) AS rank FROM c
)
SELECT * FROM k WHERE rank <= 3
"""

STATION_DELAY_OUTLIERS_SQL = f"""
WITH s AS (
  SELECT departure_station, count(*) AS ticket_count, count(*) FILTER (WHERE {_D}) AS d FROM rail_tickets GROUP BY 1
), z AS (
  SELECT departure_station, ticket_count, d / ticket_count AS station_rate,
         sum(d) OVER () / sum(ticket_count) OVER () AS overall_rate FROM s
), q AS (
  SELECT *, (station_rate - overall_rate) / sqrt(overall_rate * (1 - overall_rate) / ticket_count) AS z_score
  FROM z WHERE overall_rate > 0 AND overall_rate < 1
)
SELECT * FROM q WHERE z_score > 3
"""

DELAY_MINUTES_HISTOGRAM_SQL = f"""
WITH b AS (
  SELECT CASE WHEN {sq.delay()} IS NULL THEN 'unknown' WHEN {sq.delay()} < 0 THEN 'negative'
              WHEN {sq.delay()} <= 4 THEN '0-4' WHEN {sq.delay()} <= 14 THEN '5-14'
              WHEN {sq.delay()} <= 29 THEN '15-29' WHEN {sq.delay()} <= 59 THEN '30-59'
              WHEN {sq.delay()} <= 119 THEN '60-119' ELSE '120+' END AS delay_band
  FROM rail_tickets WHERE {_D}
), g AS (SELECT delay_band, count(*) AS ticket_count FROM b GROUP BY 1)
SELECT delay_band, ticket_count, {sq.pct('ticket_count', 'sum(ticket_count) OVER ()')} AS share_pct FROM g
"""

APPROX_DELAY_QUANTILES_BY_STATION_SQL = f"""
WITH d AS (SELECT departure_station, {sq.delay()} AS delay FROM rail_tickets WHERE {_D})
SELECT departure_station, count(delay) AS delay_count,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_delay,
       CAST(quantile_disc(delay, 0.95) AS INTEGER) AS p95_delay
FROM d WHERE delay IS NOT NULL GROUP BY 1
"""

ROUTE_DELAY_TREND_SQL = f"""
WITH c AS (
  SELECT departure_station, arrival_destination, {sq.month('date_of_purchase')} AS month_of_purchase,
         count(*) AS delayed_count, {sq.delay_mean()} AS avg_time_diff
  FROM rail_tickets WHERE {_D} AND date_of_purchase IS NOT NULL GROUP BY 1, 2, 3
), l AS (
  SELECT *, lag(avg_time_diff) OVER (PARTITION BY departure_station, arrival_destination
                                     ORDER BY month_of_purchase) AS previous_avg_time_diff FROM c
)
SELECT *, avg_time_diff - previous_avg_time_diff AS avg_time_diff_change FROM l
"""
