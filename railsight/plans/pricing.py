"""Price and revenue analyses.

Means are built from an exact decimal sum and a count per group, then
rounded once, half away from zero (see ``mean_rounded``). Table-wide figures
are added from the same aggregate, so every analysis reads the table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railsight.functions import (
    gbp_text,
    mean_rounded,
    month_label,
    pct_text,
    time_band,
    time_seconds,
)
from railsight.functions.expressions import BAND_ORDER, order_in
from railsight.operators import previous_row_change, running_total, sort_key, top_k, with_grand_totals
from railsight.operators.quantiles import lower_quantiles
from railsight.plans import sqltext as sq
from railsight.plans.base import CANCELLED, DELAYED, ON_TIME, is_status

CENTS = 2


def _price_mean(total: str, count: str) -> F.Column:
    return mean_rounded(total, count, input_scale=CENTS)


def _price_when(label: str):
    return F.when(is_status(label), F.col("price"))


def channel_price_vs_overall(tickets: DataFrame) -> DataFrame:
    """Mean price per channel and purchase month beside the mean over all tickets.

    The overall mean is total price over total count of non-null prices (a
    mean of tickets, not of group means), taken from the same aggregate.
    """
    groups = tickets.groupBy(
        "purchase_type", month_label("date_of_purchase").alias("month_of_purchase")
    ).agg(F.sum("price").alias("_s"), F.count("price").alias("_n"))
    groups = with_grand_totals(groups, {"_s": "_all_s", "_n": "_all_n"})
    return groups.select(
        "purchase_type", "month_of_purchase",
        gbp_text(_price_mean("_s", "_n")).alias("avg_price"),
        gbp_text(_price_mean("_all_s", "_all_n")).alias("overall_avg_price"),
    )


def monthly_revenue_change(tickets: DataFrame) -> DataFrame:
    """Revenue per purchase month and its change on the previous month present.

    A null purchase month is a row of its own and comes first.
    """
    months = tickets.groupBy(month_label("date_of_purchase").alias("ticket_per_month")).agg(
        F.sum("price").alias("sum_price"))
    out = previous_row_change(months, [F.col("ticket_per_month").asc_nulls_first()], "sum_price",
                              "previous_month", "price_change")
    return out.select(
        "ticket_per_month", "sum_price", "previous_month", "price_change",
        pct_text(F.col("price_change") * 100, F.col("previous_month") * 100).alias("prc_rate"),
    ).orderBy(F.col("ticket_per_month").asc_nulls_first())


def price_by_time_of_day(tickets: DataFrame) -> DataFrame:
    """Mean price and ticket count per purchase-time band, Morning to Night."""
    bands = tickets.groupBy(time_band(time_seconds("time_of_purchase")).alias("time_of_day")).agg(
        F.sum("price").alias("_s"), F.count("price").alias("_n"), F.count(F.lit(1)).alias("count_of_tickets"))
    return bands.select("time_of_day", _price_mean("_s", "_n").alias("avg_price"), "count_of_tickets") \
        .orderBy(order_in("time_of_day", BAND_ORDER))


def price_gap_by_status(tickets: DataFrame) -> DataFrame:
    """Mean on-time price, mean delayed price, their gap and the gap in percent.

    The gap is taken between the rounded means. Always one row.
    """
    rows = tickets.filter(F.col("journey_status").isin(ON_TIME, DELAYED))
    agg = rows.agg(
        F.sum(_price_when(ON_TIME)).alias("_so"), F.count(_price_when(ON_TIME)).alias("_no"),
        F.sum(_price_when(DELAYED)).alias("_sd"), F.count(_price_when(DELAYED)).alias("_nd"),
    )
    means = agg.select(_price_mean("_so", "_no").alias("on_time"), _price_mean("_sd", "_nd").alias("delayed_journey"))
    gap = means.withColumn("the_diff", F.col("delayed_journey") - F.col("on_time"))
    return gap.withColumn("prc_rate", pct_text(F.col("the_diff") * 100, F.col("on_time") * 100))


def status_price_pivot(tickets: DataFrame) -> DataFrame:
    """Per purchase month, the mean price of on-time, delayed and cancelled tickets."""
    parts = []
    for label, _ in ((ON_TIME, "on_time"), (DELAYED, "delayed"), (CANCELLED, "cancelled")):
        parts += [F.sum(_price_when(label)), F.count(_price_when(label))]
    names = []
    for short in ("on_time", "delayed", "cancelled"):
        names += [f"_s_{short}", f"_n_{short}"]
    months = tickets.groupBy(month_label("date_of_purchase").alias("month_of_purchase")).agg(
        *[p.alias(n) for p, n in zip(parts, names)])
    return months.select(
        "month_of_purchase",
        *[_price_mean(f"_s_{s}", f"_n_{s}").alias(f"{s}_avg") for s in ("on_time", "delayed", "cancelled")],
    )


def cumulative_revenue_by_month(tickets: DataFrame) -> DataFrame:
    """Revenue per purchase month and the running total from the first month."""
    months = tickets.filter(F.col("date_of_purchase").isNotNull()).groupBy(
        month_label("date_of_purchase").alias("month_of_purchase")
    ).agg(F.coalesce(F.sum("price"), F.lit(0).cast("decimal(22,2)")).alias("revenue"))
    out = running_total(months, [F.col("month_of_purchase").asc()], "revenue", "running_revenue")
    return out.select("month_of_purchase", "revenue", F.col("running_revenue").cast("decimal(22,2)"))


def first_class_premium_by_route(tickets: DataFrame) -> DataFrame:
    """Per directed route, mean first-class and standard price and the premium in percent."""
    std = F.when(F.col("ticket_class") == "Standard", F.col("price"))
    first = F.when(F.col("ticket_class") == "First Class", F.col("price"))
    routes = tickets.filter(F.col("ticket_class").isin("Standard", "First Class")).groupBy(
        "departure_station", "arrival_destination"
    ).agg(F.sum(std).alias("_ss"), F.count(std).alias("_ns"), F.sum(first).alias("_sf"), F.count(first).alias("_nf"))
    means = routes.select(
        "departure_station", "arrival_destination",
        _price_mean("_ss", "_ns").alias("standard_avg"), _price_mean("_sf", "_nf").alias("first_avg"),
    ).filter(F.col("standard_avg").isNotNull() & F.col("first_avg").isNotNull())
    return means.withColumn(
        "premium_pct",
        pct_text((F.col("first_avg") - F.col("standard_avg")) * 100, F.col("standard_avg") * 100),
    )


def price_quantiles_by_class(tickets: DataFrame) -> DataFrame:
    """Exact lower median and 90th percentile of price per class and ticket type.

    Built on a per-price histogram (``lower_quantiles``): work is spread by
    price, and each group's window sees one row per distinct price.
    """
    q = lower_quantiles(tickets, ["ticket_class", "ticket_type"], "price",
                        {"median_price": 0.5, "p90_price": 0.9}, count_col="price_count")
    return q.select("ticket_class", "ticket_type", "price_count", "median_price", "p90_price")


DECILES = [i / 10 for i in range(1, 10)]


def approx_price_quantiles(tickets: DataFrame) -> DataFrame:
    """Price deciles over all tickets, each an observed price.

    Computed exactly from the per-price histogram, which meets any rank
    tolerance and costs one small shuffle of (price, count) rows: the window
    sees one row per distinct price, however many tickets there are. The
    global aggregate yields one row even for an empty table, so there are
    always nine rows.
    """
    names = {f"_q{i}": q for i, q in enumerate(DECILES, start=1)}
    hist = lower_quantiles(tickets, [], "price", names)
    rows = [F.struct(F.lit(i / 10).cast("double").alias("quantile"),
                     F.col(f"_q{i}").cast("decimal(12,2)").alias("price")) for i in range(1, 10)]
    return hist.select(F.explode(F.array(*rows)).alias("_r")).select("_r.quantile", "_r.price")


def route_revenue_ranking(tickets: DataFrame) -> DataFrame:
    """Every directed route ranked by revenue, highest first.

    Routes are pairs of stations, so the ranked set is bounded by the station
    count squared however many tickets there are.
    """
    routes = tickets.groupBy("departure_station", "arrival_destination").agg(
        F.count(F.lit(1)).alias("ticket_count"), F.sum("price").alias("revenue"))
    order = [sort_key("revenue", True), sort_key("departure_station"), sort_key("arrival_destination")]
    return top_k(routes, None, order, "revenue_rank")


def route_monthly_revenue_change(tickets: DataFrame) -> DataFrame:
    """Revenue per route and purchase month, with the change on the route's previous month."""
    cells = tickets.filter(F.col("date_of_purchase").isNotNull()).groupBy(
        "departure_station", "arrival_destination", month_label("date_of_purchase").alias("month_of_purchase")
    ).agg(F.sum("price").alias("revenue"))
    return previous_row_change(cells, [F.col("month_of_purchase").asc()], "revenue", "previous_revenue",
                               "revenue_change", partition_by=["departure_station", "arrival_destination"])


# Reference statements (DuckDB).
CHANNEL_PRICE_VS_OVERALL_SQL = f"""
WITH g AS (
  SELECT purchase_type, {sq.month('date_of_purchase')} AS month_of_purchase,
         sum({sq.cents('price')}) AS s, count(price) AS n
  FROM rail_tickets GROUP BY ALL
), t AS (SELECT sum({sq.cents('price')}) AS s, count(price) AS n FROM rail_tickets)
SELECT purchase_type, month_of_purchase,
       CAST({sq.rr('g.s', '100 * g.n')} AS VARCHAR) || ' GBP' AS avg_price,
       CAST({sq.rr('t.s', '100 * t.n')} AS VARCHAR) || ' GBP' AS overall_avg_price
FROM g, t
"""

MONTHLY_REVENUE_CHANGE_SQL = f"""
WITH m AS (
  SELECT {sq.month('date_of_purchase')} AS ticket_per_month, CAST(sum(price) AS DECIMAL(22,2)) AS sum_price
  FROM rail_tickets GROUP BY 1
), l AS (
  SELECT *, lag(sum_price) OVER (ORDER BY ticket_per_month NULLS FIRST) AS previous_month FROM m
)
SELECT ticket_per_month, sum_price, previous_month,
       CAST(sum_price - previous_month AS DECIMAL(23,2)) AS price_change,
       {sq.pct(sq.cents('sum_price - previous_month'), sq.cents('previous_month'))} AS prc_rate
FROM l ORDER BY ticket_per_month NULLS FIRST
"""

_BAND = f"""CASE WHEN {sq.secs('time_of_purchase')} BETWEEN 18000 AND 43199 THEN 'Morning'
            WHEN {sq.secs('time_of_purchase')} BETWEEN 43200 AND 61199 THEN 'Midday'
            WHEN {sq.secs('time_of_purchase')} BETWEEN 61200 AND 79199 THEN 'Evening'
            ELSE 'Night' END"""

PRICE_BY_TIME_OF_DAY_SQL = f"""
SELECT {_BAND} AS time_of_day, {sq.price_mean()} AS avg_price, count(*) AS count_of_tickets
FROM rail_tickets GROUP BY 1
ORDER BY CASE time_of_day WHEN 'Morning' THEN 1 WHEN 'Midday' THEN 2 WHEN 'Evening' THEN 3 ELSE 4 END
"""

PRICE_GAP_BY_STATUS_SQL = f"""
WITH m AS (
  SELECT {sq.price_mean("journey_status = 'On Time'")} AS on_time,
         {sq.price_mean("journey_status = 'Delayed'")} AS delayed_journey
  FROM rail_tickets
)
SELECT on_time, delayed_journey, CAST(delayed_journey - on_time AS DECIMAL(19,2)) AS the_diff,
       {sq.pct(sq.cents('delayed_journey - on_time'), sq.cents('on_time'))} AS prc_rate
FROM m
"""

STATUS_PRICE_PIVOT_SQL = f"""
SELECT {sq.month('date_of_purchase')} AS month_of_purchase,
       {sq.price_mean("journey_status = 'On Time'")} AS on_time_avg,
       {sq.price_mean("journey_status = 'Delayed'")} AS delayed_avg,
       {sq.price_mean("journey_status = 'Cancelled'")} AS cancelled_avg
FROM rail_tickets GROUP BY 1
"""

CUMULATIVE_REVENUE_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT {sq.month('date_of_purchase')} AS month_of_purchase, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
  FROM rail_tickets WHERE date_of_purchase IS NOT NULL GROUP BY 1
)
SELECT month_of_purchase, revenue,
       CAST(sum(revenue) OVER (ORDER BY month_of_purchase ROWS UNBOUNDED PRECEDING) AS DECIMAL(22,2)) AS running_revenue
FROM m
"""

FIRST_CLASS_PREMIUM_BY_ROUTE_SQL = f"""
WITH r AS (
  SELECT departure_station, arrival_destination,
         {sq.price_mean("ticket_class = 'Standard'")} AS standard_avg,
         {sq.price_mean("ticket_class = 'First Class'")} AS first_avg
  FROM rail_tickets GROUP BY 1, 2
)
SELECT departure_station, arrival_destination, standard_avg, first_avg,
       {sq.pct(sq.cents('first_avg - standard_avg'), sq.cents('standard_avg'))} AS premium_pct
FROM r WHERE standard_avg IS NOT NULL AND first_avg IS NOT NULL
"""

PRICE_QUANTILES_BY_CLASS_SQL = """
SELECT ticket_class, ticket_type, count(price) AS price_count,
       CAST(quantile_disc(price, 0.5) AS DECIMAL(12,2)) AS median_price,
       CAST(quantile_disc(price, 0.9) AS DECIMAL(12,2)) AS p90_price
FROM rail_tickets WHERE price IS NOT NULL GROUP BY 1, 2
"""

ROUTE_REVENUE_RANKING_SQL = """
WITH r AS (
  SELECT departure_station, arrival_destination, count(*) AS ticket_count,
         CAST(sum(price) AS DECIMAL(22,2)) AS revenue
  FROM rail_tickets GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, departure_station ASC NULLS LAST,
                                  arrival_destination ASC NULLS LAST) AS INTEGER) AS revenue_rank
FROM r
"""

ROUTE_MONTHLY_REVENUE_CHANGE_SQL = f"""
WITH c AS (
  SELECT departure_station, arrival_destination, {sq.month('date_of_purchase')} AS month_of_purchase,
         CAST(sum(price) AS DECIMAL(22,2)) AS revenue
  FROM rail_tickets WHERE date_of_purchase IS NOT NULL GROUP BY 1, 2, 3
), l AS (
  SELECT *, lag(revenue) OVER (PARTITION BY departure_station, arrival_destination ORDER BY month_of_purchase)
            AS previous_revenue FROM c
)
SELECT departure_station, arrival_destination, month_of_purchase, revenue, previous_revenue,
       CAST(revenue - previous_revenue AS DECIMAL(23,2)) AS revenue_change
FROM l
"""

APPROX_PRICE_QUANTILES_SQL = """
WITH q AS (SELECT quantile_disc(price, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS v FROM rail_tickets)
SELECT r.i / 10 AS quantile, CAST(q.v[r.i] AS DECIMAL(12,2)) AS price FROM q, range(1, 10) r(i)
"""
