"""Demand analyses: routes, destinations, channels, payment and booking lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railsight.functions import (
    is_time_text,
    lead_days,
    mean_rounded,
    month_label,
    pct_text,
)
from railsight.operators import best_per_group, previous_row_change, sort_key, top_k, with_grand_totals
from railsight.plans import sqltext as sq
from railsight.plans.base import CANCELLED, DELAYED, count_status, delay_col, is_status


def top_routes_by_month(tickets: DataFrame, k: int = 3) -> DataFrame:
    """The k directed routes with the most tickets in each purchase month."""
    cells = tickets.groupBy(
        "departure_station", "arrival_destination", month_label("date_of_purchase").alias("month_of_purchase")
    ).agg(F.count(F.lit(1)).alias("ticket_count"))
    order = [sort_key("ticket_count", True), sort_key("departure_station"), sort_key("arrival_destination")]
    return top_k(cells, k, order, "ticket_count_ranked", partition_by=["month_of_purchase"])


def top_payment_by_channel(tickets: DataFrame) -> DataFrame:
    """The most used payment method of each purchase channel; one row even on a tie."""
    cells = tickets.groupBy("purchase_type", "payment_method").agg(F.count(F.lit(1)).alias("payment_count"))
    best = best_per_group(
        cells, ["purchase_type"],
        [-F.col("payment_count"), F.col("payment_method").isNull(), F.col("payment_method")],
        ["payment_method", "payment_count"],
    )
    return best.withColumn("payment_count_ranked", F.lit(1))


def booking_lead_time(tickets: DataFrame) -> DataFrame:
    """Mean and population standard deviation of booking lead days per ticket type."""
    lead = lead_days("date_of_purchase", "date_of_journey")
    groups = tickets.groupBy("ticket_type").agg(
        F.sum(lead).alias("_s"), F.count(lead).alias("_n"), F.stddev_pop(lead).alias("_sd"))
    return groups.select(
        "ticket_type",
        mean_rounded("_s", "_n").alias("avg_time_diff"),
        F.round("_sd", 2).alias("stddev_time_diff"),
    )


def monthly_volume_change(tickets: DataFrame) -> DataFrame:
    """Tickets and delayed tickets per purchase month, each with its change on the previous month."""
    months = tickets.filter(F.col("date_of_purchase").isNotNull()).groupBy(
        month_label("date_of_purchase").alias("month_of_purchase")
    ).agg(F.count(F.lit(1)).alias("ticket_count"), count_status(DELAYED).alias("delayed_trip"))
    order = [F.col("month_of_purchase").asc()]
    out = previous_row_change(months, order, "ticket_count", "_pt", "the_diff")
    out = previous_row_change(out, order, "delayed_trip", "_pd", "the_diff_1")
    return out.select("month_of_purchase", "ticket_count", "the_diff", "delayed_trip", "the_diff_1")


def top_destinations(tickets: DataFrame, k: int = 5) -> DataFrame:
    """The k arrival stations with the most tickets over the whole period."""
    dests = tickets.groupBy("arrival_destination").agg(F.count(F.lit(1)).alias("ticket_count"))
    order = [sort_key("ticket_count", True), sort_key("arrival_destination")]
    return top_k(dests, k, order, "ticket_count_ranked")


def payment_share_by_channel(tickets: DataFrame) -> DataFrame:
    """Every payment method's share of its purchase channel."""
    cells = tickets.groupBy("purchase_type", "payment_method").agg(F.count(F.lit(1)).alias("payment_count"))
    cells = cells.withColumn("channel_count", F.sum("payment_count").over(Window.partitionBy("purchase_type")))
    return cells.withColumn("share_pct", pct_text("payment_count", "channel_count"))


def hourly_purchase_profile(tickets: DataFrame) -> DataFrame:
    """Tickets, mean price and online share per hour of purchase."""
    t = F.trim(F.col("time_of_purchase"))
    hour = F.when(is_time_text(t), F.substring_index(t, ":", 1).try_cast("int"))
    groups = tickets.groupBy(hour.alias("purchase_hour")).agg(
        F.count(F.lit(1)).alias("ticket_count"), F.sum("price").alias("_s"), F.count("price").alias("_n"),
        F.count_if(F.col("purchase_type") == "Online").alias("_online"))
    return groups.select(
        "purchase_hour", "ticket_count",
        mean_rounded("_s", "_n", input_scale=2).alias("avg_price"),
        pct_text("_online", "ticket_count").alias("online_share"),
    )


def channel_mix_by_month(tickets: DataFrame) -> DataFrame:
    """Online and station ticket counts per purchase month, with the online share."""
    months = tickets.groupBy(month_label("date_of_purchase").alias("month_of_purchase")).agg(
        F.count_if(F.col("purchase_type") == "Online").alias("online_count"),
        F.count_if(F.col("purchase_type") == "Station").alias("station_count"),
        F.count(F.lit(1)).alias("ticket_count"),
    )
    return months.withColumn("online_share", pct_text("online_count", "ticket_count"))


def lead_time_histogram(tickets: DataFrame) -> DataFrame:
    """Ticket counts by ticket type and days booked ahead, with the cumulative share."""
    cells = tickets.groupBy("ticket_type", lead_days("date_of_purchase", "date_of_journey").cast("int")
                            .alias("lead_days")).agg(F.count(F.lit(1)).alias("ticket_count"))
    known = F.when(F.col("lead_days").isNotNull(), F.col("ticket_count")).otherwise(F.lit(0))
    by_type = Window.partitionBy("ticket_type")
    upto = by_type.orderBy(F.col("lead_days").asc_nulls_last()).rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    cells = cells.withColumn("_cum", F.sum(known).over(upto)).withColumn("_all", F.sum(known).over(by_type))
    share = F.when(F.col("lead_days").isNotNull(), pct_text("_cum", "_all"))
    return cells.select("ticket_type", "lead_days", "ticket_count", share.alias("cumulative_share"))


def approx_distinct_routes(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct directed routes per purchase month, from HyperLogLog++ sketches."""
    route = F.when(F.col("departure_station").isNotNull() & F.col("arrival_destination").isNotNull(),
                   F.struct("departure_station", "arrival_destination"))
    months = tickets.groupBy(month_label("date_of_purchase").alias("month_of_purchase")).agg(
        F.count(F.lit(1)).alias("ticket_count"), F.approx_count_distinct(route, rsd).alias("_d"))
    return months.select("month_of_purchase", "ticket_count", F.col("_d").cast("double").alias("distinct_routes"))


def approx_top_routes(tickets: DataFrame, support: float = 0.01) -> DataFrame:
    """Routes holding at least ``support`` of all tickets, with their counts.

    Counting per route is a two-phase aggregate whose shuffle carries one
    partial count per route and task, so the counts are exact and the cost
    stays that of a sketch; the heavy-hitter cut is then applied to them.
    """
    routes = tickets.groupBy("departure_station", "arrival_destination").agg(F.count(F.lit(1)).alias("est_count"))
    routes = with_grand_totals(routes, {"est_count": "_all_n"})
    return routes.filter(F.col("est_count") >= F.col("_all_n") * F.lit(support)).select(
        "departure_station", "arrival_destination", "est_count")


def monthly_kpi_summary(tickets: DataFrame) -> DataFrame:
    """Headline figures per purchase month: volume, revenue, delays and cancellations."""
    delayed_delay = F.when(is_status(DELAYED), delay_col())
    months = tickets.filter(F.col("date_of_purchase").isNotNull()).groupBy(
        month_label("date_of_purchase").alias("month_of_purchase")
    ).agg(
        F.count(F.lit(1)).alias("ticket_count"), F.sum("price").alias("revenue"), F.count("price").alias("_n"),
        count_status(DELAYED).alias("delayed_count"), count_status(CANCELLED).alias("cancelled_count"),
        F.sum(delayed_delay).alias("_ds"), F.count(delayed_delay).alias("_dn"),
    )
    return months.select(
        "month_of_purchase", "ticket_count", "revenue",
        mean_rounded("revenue", "_n", input_scale=2).alias("avg_price"),
        "delayed_count", "cancelled_count",
        pct_text("delayed_count", "ticket_count").alias("delay_rate"),
        mean_rounded("_ds", "_dn").alias("avg_delay"),
    )


def station_scorecard(tickets: DataFrame) -> DataFrame:
    """Per departure station: volume, revenue, delays, cancellations, mean delay, top reason.

    One scan: the first aggregate is per station and reason, the second rolls
    it up per station and picks the most frequent reason among delayed rows
    from the same partial counts.
    """
    delayed = is_status(DELAYED)
    delayed_delay = F.when(delayed, delay_col())
    cells = tickets.groupBy("departure_station", "reason_for_delay").agg(
        F.count(F.lit(1)).alias("_t"), F.sum("price").alias("_rev"),
        F.count_if(delayed).alias("_dc"), count_status(CANCELLED).alias("_cc"),
        F.sum(delayed_delay).alias("_ds"), F.count(delayed_delay).alias("_dn"),
    )
    reason_rank = F.when((F.col("_dc") > 0) & F.col("reason_for_delay").isNotNull(),
                         F.struct((-F.col("_dc")).alias("c"), F.col("reason_for_delay").alias("r")))
    stations = cells.groupBy("departure_station").agg(
        F.sum("_t").alias("ticket_count"), F.sum("_rev").alias("revenue"),
        F.sum("_dc").alias("delayed_count"), F.sum("_cc").alias("cancelled_count"),
        F.sum("_ds").alias("_ds"), F.sum("_dn").alias("_dn"), F.min(reason_rank).alias("_top"),
    )
    return stations.select(
        "departure_station", "ticket_count", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        "delayed_count", "cancelled_count",
        pct_text("delayed_count", "ticket_count").alias("delay_rate"),
        mean_rounded("_ds", "_dn").alias("avg_delay"),
        F.col("_top.r").alias("top_reason"),
    )


# Reference statements (DuckDB).
_D = "journey_status = 'Delayed'"
_HOUR = ("(CASE WHEN regexp_matches(trim(time_of_purchase), " + sq.TIME_RE + ") "
         "THEN CAST(split_part(trim(time_of_purchase), ':', 1) AS INTEGER) END)")

TOP_ROUTES_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT departure_station, arrival_destination, {sq.month('date_of_purchase')} AS month_of_purchase,
         count(*) AS ticket_count
  FROM rail_tickets GROUP BY 1, 2, 3
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_of_purchase ORDER BY ticket_count DESC,
                 departure_station ASC NULLS LAST, arrival_destination ASC NULLS LAST) AS INTEGER)
            AS ticket_count_ranked FROM c
)
SELECT * FROM k WHERE ticket_count_ranked <= 3
"""

TOP_PAYMENT_BY_CHANNEL_SQL = """
WITH c AS (SELECT purchase_type, payment_method, count(*) AS payment_count FROM rail_tickets GROUP BY 1, 2),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY purchase_type ORDER BY payment_count DESC,
                                    payment_method ASC NULLS LAST) AS INTEGER) AS payment_count_ranked FROM c
)
SELECT * FROM k WHERE payment_count_ranked = 1
"""

BOOKING_LEAD_TIME_SQL = f"""
SELECT ticket_type, {sq.rr(f"sum({sq.lead()})", f"count({sq.lead()})")} AS avg_time_diff,
       round(stddev_pop({sq.lead()}), 2) AS stddev_time_diff
FROM rail_tickets GROUP BY 1
"""

MONTHLY_VOLUME_CHANGE_SQL = f"""
WITH m AS (
  SELECT {sq.month('date_of_purchase')} AS month_of_purchase, count(*) AS ticket_count,
         count(*) FILTER (WHERE {_D}) AS delayed_trip
  FROM rail_tickets WHERE date_of_purchase IS NOT NULL GROUP BY 1
)
SELECT month_of_purchase, ticket_count,
       ticket_count - lag(ticket_count) OVER (ORDER BY month_of_purchase) AS the_diff,
       delayed_trip, delayed_trip - lag(delayed_trip) OVER (ORDER BY month_of_purchase) AS the_diff_1
FROM m
"""

TOP_DESTINATIONS_SQL = """
WITH d AS (SELECT arrival_destination, count(*) AS ticket_count FROM rail_tickets GROUP BY 1),
k AS (
  SELECT *, CAST(row_number() OVER (ORDER BY ticket_count DESC, arrival_destination ASC NULLS LAST) AS INTEGER)
            AS ticket_count_ranked FROM d
)
SELECT * FROM k WHERE ticket_count_ranked <= 5
"""

PAYMENT_SHARE_BY_CHANNEL_SQL = f"""
WITH c AS (SELECT purchase_type, payment_method, count(*) AS payment_count FROM rail_tickets GROUP BY 1, 2),
t AS (SELECT *, sum(payment_count) OVER (PARTITION BY purchase_type) AS channel_count FROM c)
SELECT purchase_type, payment_method, payment_count, CAST(channel_count AS BIGINT) AS channel_count,
       {sq.pct('payment_count', 'channel_count')} AS share_pct
FROM t
"""

HOURLY_PURCHASE_PROFILE_SQL = f"""
SELECT {_HOUR} AS purchase_hour, count(*) AS ticket_count, {sq.price_mean()} AS avg_price,
       {sq.pct("count(*) FILTER (WHERE purchase_type = 'Online')", 'count(*)')} AS online_share
FROM rail_tickets GROUP BY 1
"""

CHANNEL_MIX_BY_MONTH_SQL = f"""
SELECT {sq.month('date_of_purchase')} AS month_of_purchase,
       count(*) FILTER (WHERE purchase_type = 'Online') AS online_count,
       count(*) FILTER (WHERE purchase_type = 'Station') AS station_count,
       count(*) AS ticket_count,
       {sq.pct("count(*) FILTER (WHERE purchase_type = 'Online')", 'count(*)')} AS online_share
FROM rail_tickets GROUP BY 1
"""

LEAD_TIME_HISTOGRAM_SQL = f"""
WITH c AS (
  SELECT ticket_type, CAST({sq.lead()} AS INTEGER) AS lead_days, count(*) AS ticket_count
  FROM rail_tickets GROUP BY 1, 2
), w AS (
  SELECT *,
    sum(CASE WHEN lead_days IS NOT NULL THEN ticket_count ELSE 0 END)
      OVER (PARTITION BY ticket_type ORDER BY lead_days ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS cum,
    sum(CASE WHEN lead_days IS NOT NULL THEN ticket_count ELSE 0 END) OVER (PARTITION BY ticket_type) AS total
  FROM c
)
SELECT ticket_type, lead_days, ticket_count,
       CASE WHEN lead_days IS NOT NULL THEN {sq.pct('cum', 'total')} END AS cumulative_share
FROM w
"""

MONTHLY_KPI_SUMMARY_SQL = f"""
SELECT {sq.month('date_of_purchase')} AS month_of_purchase, count(*) AS ticket_count,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue, {sq.price_mean()} AS avg_price,
       count(*) FILTER (WHERE {_D}) AS delayed_count,
       count(*) FILTER (WHERE journey_status = 'Cancelled') AS cancelled_count,
       {sq.pct(f"count(*) FILTER (WHERE {_D})", 'count(*)')} AS delay_rate,
       {sq.delay_mean(_D)} AS avg_delay
FROM rail_tickets WHERE date_of_purchase IS NOT NULL GROUP BY 1
"""

STATION_SCORECARD_SQL = f"""
WITH s AS (
  SELECT departure_station, count(*) AS ticket_count, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
         count(*) FILTER (WHERE {_D}) AS delayed_count,
         count(*) FILTER (WHERE journey_status = 'Cancelled') AS cancelled_count,
         {sq.pct(f"count(*) FILTER (WHERE {_D})", 'count(*)')} AS delay_rate,
         {sq.delay_mean(_D)} AS avg_delay
  FROM rail_tickets GROUP BY 1
), r AS (
  SELECT departure_station, reason_for_delay, count(*) AS n FROM rail_tickets
  WHERE {_D} AND reason_for_delay IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT departure_station, reason_for_delay AS top_reason,
         row_number() OVER (PARTITION BY departure_station ORDER BY n DESC, reason_for_delay) AS k FROM r
)
SELECT s.*, t.top_reason FROM s LEFT JOIN t ON s.departure_station IS NOT DISTINCT FROM t.departure_station AND t.k = 1
"""
