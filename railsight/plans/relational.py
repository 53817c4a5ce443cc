"""One small query per relational building block the analyses are made of.

Each query is the step of an analysis where the operator first appears,
over the whole ticket table, so the operator can be run, timed and tested
on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railsight.functions import delay_minutes, lead_days, mean_rounded, month_label, time_band, time_seconds
from railsight.functions.expressions import gbp_text
from railsight.operators import previous_row_change, sort_key, top_k, with_grand_totals
from railsight.plans import sqltext as sq
from railsight.plans.base import DELAYED, ON_TIME, count_status, delay_col, delayed_only


def filter_compare(tickets: DataFrame) -> DataFrame:
    """Delayed tickets with their minutes late: an equality filter on the status."""
    return delayed_only(tickets).select("departure_station", "journey_status", delay_col().alias("time_diff"))


def filter_in(tickets: DataFrame) -> DataFrame:
    """Tickets whose status is in a list of labels."""
    return tickets.filter(F.col("journey_status").isin(ON_TIME, DELAYED)).select(
        "transaction_id", "journey_status", "price")


def predicate_between(tickets: DataFrame) -> DataFrame:
    """Purchase time against each band's inclusive range."""
    s = time_seconds("time_of_purchase")
    return tickets.select(
        "transaction_id", s.alias("purchase_sec"),
        s.between(18000, 43199).alias("in_morning"), s.between(43200, 61199).alias("in_midday"),
        s.between(61200, 79199).alias("in_evening"))


def case_when(tickets: DataFrame) -> DataFrame:
    """The purchase-time band of each ticket: first matching branch, else Night."""
    return tickets.select("transaction_id", time_band(time_seconds("time_of_purchase")).alias("time_of_day"))


def _with_lead(df: DataFrame) -> DataFrame:
    return df.select("ticket_type", lead_days("date_of_purchase", "date_of_journey").alias("_lead"))


def _lead_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("ticket_type").agg(F.sum("_lead").alias("_s"), F.count("_lead").alias("_n"),
                                         F.stddev_pop("_lead").alias("_sd"))


def _lead_output(df: DataFrame) -> DataFrame:
    return df.select("ticket_type", mean_rounded("_s", "_n").alias("avg_time_diff"),
                     F.round("_sd", 2).alias("stddev_time_diff"))


def staged_query(tickets: DataFrame) -> DataFrame:
    """Booking lead statistics as three named steps chained with ``transform``."""
    return tickets.transform(_with_lead).transform(_lead_stats).transform(_lead_output)


def join_cross_scalar(tickets: DataFrame) -> DataFrame:
    """Mean price per channel with the table-wide mean attached to every row.

    The one-row figure is attached from the channels' own partial sums, so
    no join (and no cross product) is needed.
    """
    groups = tickets.groupBy("purchase_type").agg(F.sum("price").alias("_s"), F.count("price").alias("_n"))
    groups = with_grand_totals(groups, {"_s": "_all_s", "_n": "_all_n"})
    return groups.select("purchase_type", gbp_text(mean_rounded("_s", "_n", 2)).alias("avg_price"),
                         gbp_text(mean_rounded("_all_s", "_all_n", 2)).alias("overall_avg_price"))


def join_inner_equi(tickets: DataFrame) -> DataFrame:
    """Monthly tickets and monthly delayed tickets as two aggregates joined on the month.

    Both sides hold one row per month, so the join is between two tiny
    inputs; an inner equi-join drops the null month. A month without delays
    stays, with 0.
    """
    month = month_label("date_of_purchase").alias("month_of_purchase")
    totals = tickets.groupBy(month).agg(F.count(F.lit(1)).alias("ticket_count"))
    delayed = tickets.groupBy(month).agg(count_status(DELAYED).alias("delayed_trip"))
    return totals.join(delayed, "month_of_purchase", "inner")


def group_by_columns(tickets: DataFrame) -> DataFrame:
    """Ticket count per channel and payment method."""
    return tickets.groupBy("purchase_type", "payment_method").agg(F.count(F.lit(1)).alias("payment_count"))


def group_by_expression(tickets: DataFrame) -> DataFrame:
    """Ticket count per purchase month, grouping by a computed label."""
    return tickets.groupBy(month_label("date_of_purchase").alias("month_of_purchase")).agg(
        F.count(F.lit(1)).alias("ticket_count"))


def agg_count(tickets: DataFrame) -> DataFrame:
    """Rows per class and purchase month, nulls included."""
    return tickets.groupBy("ticket_class", month_label("date_of_purchase").alias("per_month")).agg(
        F.count(F.lit(1)).alias("journey_count"))


def agg_sum(tickets: DataFrame) -> DataFrame:
    """Total price per purchase month."""
    return tickets.groupBy(month_label("date_of_purchase").alias("ticket_per_month")).agg(
        F.sum("price").alias("sum_price"))


def agg_avg(tickets: DataFrame) -> DataFrame:
    """Mean price per journey status, rounded to pence."""
    return tickets.filter(F.col("journey_status").isin(ON_TIME, DELAYED)).groupBy("journey_status").agg(
        F.sum("price").alias("_s"), F.count("price").alias("_n")).select(
        "journey_status", mean_rounded("_s", "_n", 2).alias("avg_price"))


def agg_min_max(tickets: DataFrame) -> DataFrame:
    """Extremes of price and purchase date in one row."""
    return tickets.agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                       F.min("date_of_purchase").alias("min_date"), F.max("date_of_purchase").alias("max_date"))


def agg_stddev_pop(tickets: DataFrame) -> DataFrame:
    """Population standard deviation of booking lead days per ticket type."""
    return tickets.groupBy("ticket_type").agg(
        F.stddev_pop(lead_days("date_of_purchase", "date_of_journey")).alias("stddev_lead_days"))


def agg_conditional_count(tickets: DataFrame) -> DataFrame:
    """Delayed rows per class and purchase month, counted with a predicate."""
    return tickets.groupBy("ticket_class", month_label("date_of_purchase").alias("per_month")).agg(
        count_status(DELAYED).alias("delayed_journey"))


def agg_pivot(tickets: DataFrame) -> DataFrame:
    """Mean on-time and delayed price turned from rows into two columns."""
    per_status = agg_avg(tickets)
    return per_status.agg(
        F.max(F.when(F.col("journey_status") == ON_TIME, F.col("avg_price"))).alias("on_time"),
        F.max(F.when(F.col("journey_status") == DELAYED, F.col("avg_price"))).alias("delayed_journey"))


def _station_delay(tickets: DataFrame) -> DataFrame:
    d = delay_col()
    return delayed_only(tickets).groupBy("departure_station").agg(F.sum(d).alias("_s"), F.count(d).alias("_n")) \
        .select("departure_station", mean_rounded("_s", "_n").alias("avg_time_diff"))


def round_two_places(tickets: DataFrame) -> DataFrame:
    """Mean delay per departure station among delayed journeys, to two decimals."""
    return _station_delay(tickets)


def row_number_global(tickets: DataFrame) -> DataFrame:
    """Every departure station numbered by mean delay, highest first."""
    return top_k(_station_delay(tickets), None,
                 [sort_key("avg_time_diff", True), sort_key("departure_station")], "avg_time_diff_ranked")


def row_number_partitioned(tickets: DataFrame) -> DataFrame:
    """Every route numbered by tickets within its purchase month."""
    cells = tickets.groupBy("departure_station", "arrival_destination",
                            month_label("date_of_purchase").alias("month_of_purchase")).agg(
        F.count(F.lit(1)).alias("ticket_count"))
    order = [sort_key("ticket_count", True), sort_key("departure_station"), sort_key("arrival_destination")]
    return top_k(cells, None, order, "ticket_count_ranked", partition_by=["month_of_purchase"])


def lag_previous(tickets: DataFrame) -> DataFrame:
    """Revenue per purchase month beside the previous row's revenue."""
    return previous_row_change(agg_sum(tickets), [F.col("ticket_per_month").asc_nulls_first()], "sum_price",
                               "previous_month", None)


def month_bucket(tickets: DataFrame) -> DataFrame:
    return tickets.select("transaction_id", "date_of_purchase",
                          month_label("date_of_purchase").alias("month_of_purchase"))


def delay_minutes_per_ticket(tickets: DataFrame) -> DataFrame:
    return tickets.select("transaction_id", "arrival_time", "actual_arrival_time",
                          delay_minutes(time_seconds("actual_arrival_time"), time_seconds("arrival_time"))
                          .alias("delay_minutes"))


def lead_days_per_ticket(tickets: DataFrame) -> DataFrame:
    return tickets.select("transaction_id", lead_days("date_of_purchase", "date_of_journey").alias("lead_days"))


def day_of_week(tickets: DataFrame) -> DataFrame:
    """Journey weekday number, Sunday = 1 to Saturday = 7."""
    return tickets.select("transaction_id", "date_of_journey", F.dayofweek("date_of_journey").alias("day_of_week"))


def day_name(tickets: DataFrame) -> DataFrame:
    return tickets.select("transaction_id", "date_of_journey",
                          F.date_format("date_of_journey", "EEEE").alias("day_name"))


# Reference statements (DuckDB).
_DEL = "journey_status = 'Delayed'"

FILTER_COMPARE_SQL = f"""
SELECT departure_station, journey_status, CAST({sq.delay()} AS INTEGER) AS time_diff FROM rail_tickets WHERE {_DEL}
"""

FILTER_IN_SQL = """
SELECT transaction_id, journey_status, price FROM rail_tickets WHERE journey_status IN ('On Time', 'Delayed')
"""

PREDICATE_BETWEEN_SQL = f"""
SELECT transaction_id, {sq.secs('time_of_purchase')} AS purchase_sec,
       {sq.secs('time_of_purchase')} BETWEEN 18000 AND 43199 AS in_morning,
       {sq.secs('time_of_purchase')} BETWEEN 43200 AND 61199 AS in_midday,
       {sq.secs('time_of_purchase')} BETWEEN 61200 AND 79199 AS in_evening
FROM rail_tickets
"""

CASE_WHEN_SQL = f"""
SELECT transaction_id,
       CASE WHEN {sq.secs('time_of_purchase')} BETWEEN 18000 AND 43199 THEN 'Morning'
            WHEN {sq.secs('time_of_purchase')} BETWEEN 43200 AND 61199 THEN 'Midday'
            WHEN {sq.secs('time_of_purchase')} BETWEEN 61200 AND 79199 THEN 'Evening'
            ELSE 'Night' END AS time_of_day
FROM rail_tickets
"""

STAGED_QUERY_SQL = f"""
WITH first_step AS (SELECT ticket_type, {sq.lead()} AS lead FROM rail_tickets),
second_step AS (SELECT ticket_type, sum(lead) AS s, count(lead) AS n, stddev_pop(lead) AS sd
                FROM first_step GROUP BY 1)
SELECT ticket_type, {sq.rr('s', 'n')} AS avg_time_diff, round(sd, 2) AS stddev_time_diff FROM second_step
"""

JOIN_CROSS_SCALAR_SQL = f"""
WITH g AS (SELECT purchase_type, sum({sq.cents('price')}) AS s, count(price) AS n FROM rail_tickets GROUP BY 1),
t AS (SELECT sum({sq.cents('price')}) AS s, count(price) AS n FROM rail_tickets)
SELECT purchase_type, CAST({sq.rr('g.s', '100 * g.n')} AS VARCHAR) || ' GBP' AS avg_price,
       CAST({sq.rr('t.s', '100 * t.n')} AS VARCHAR) || ' GBP' AS overall_avg_price
FROM g CROSS JOIN t
"""

JOIN_INNER_EQUI_SQL = f"""
WITH a AS (SELECT {sq.month('date_of_purchase')} AS month_of_purchase, count(*) AS ticket_count
           FROM rail_tickets GROUP BY 1),
b AS (SELECT {sq.month('date_of_purchase')} AS month_of_purchase, count(*) FILTER (WHERE {_DEL}) AS delayed_trip
      FROM rail_tickets GROUP BY 1)
SELECT a.month_of_purchase, ticket_count, delayed_trip FROM a JOIN b ON a.month_of_purchase = b.month_of_purchase
"""

GROUP_BY_COLUMNS_SQL = """
SELECT purchase_type, payment_method, count(*) AS payment_count FROM rail_tickets GROUP BY 1, 2
"""

GROUP_BY_EXPRESSION_SQL = f"""
SELECT {sq.month('date_of_purchase')} AS month_of_purchase, count(*) AS ticket_count FROM rail_tickets GROUP BY 1
"""

AGG_COUNT_SQL = f"""
SELECT ticket_class, {sq.month('date_of_purchase')} AS per_month, count(*) AS journey_count
FROM rail_tickets GROUP BY 1, 2
"""

AGG_SUM_SQL = f"""
SELECT {sq.month('date_of_purchase')} AS ticket_per_month, CAST(sum(price) AS DECIMAL(22,2)) AS sum_price
FROM rail_tickets GROUP BY 1
"""

AGG_AVG_SQL = f"""
SELECT journey_status, {sq.price_mean()} AS avg_price FROM rail_tickets
WHERE journey_status IN ('On Time', 'Delayed') GROUP BY 1
"""

AGG_MIN_MAX_SQL = """
SELECT min(price) AS min_price, max(price) AS max_price, min(date_of_purchase) AS min_date,
       max(date_of_purchase) AS max_date FROM rail_tickets
"""

AGG_STDDEV_POP_SQL = f"""
SELECT ticket_type, stddev_pop({sq.lead()}) AS stddev_lead_days FROM rail_tickets GROUP BY 1
"""

AGG_CONDITIONAL_COUNT_SQL = f"""
SELECT ticket_class, {sq.month('date_of_purchase')} AS per_month,
       count(*) FILTER (WHERE {_DEL}) AS delayed_journey
FROM rail_tickets GROUP BY 1, 2
"""

AGG_PIVOT_SQL = f"""
WITH s AS ({AGG_AVG_SQL})
SELECT max(CASE WHEN journey_status = 'On Time' THEN avg_price END) AS on_time,
       max(CASE WHEN journey_status = 'Delayed' THEN avg_price END) AS delayed_journey
FROM s
"""

ROUND_TWO_PLACES_SQL = f"""
SELECT departure_station, {sq.delay_mean()} AS avg_time_diff FROM rail_tickets WHERE {_DEL} GROUP BY 1
"""

ROW_NUMBER_GLOBAL_SQL = f"""
WITH s AS ({ROUND_TWO_PLACES_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY avg_time_diff DESC NULLS LAST, departure_station ASC NULLS LAST)
               AS INTEGER) AS avg_time_diff_ranked FROM s
"""

ROW_NUMBER_PARTITIONED_SQL = f"""
WITH c AS (
  SELECT departure_station, arrival_destination, {sq.month('date_of_purchase')} AS month_of_purchase,
         count(*) AS ticket_count FROM rail_tickets GROUP BY 1, 2, 3
)
SELECT *, CAST(row_number() OVER (PARTITION BY month_of_purchase ORDER BY ticket_count DESC,
               departure_station ASC NULLS LAST, arrival_destination ASC NULLS LAST) AS INTEGER)
          AS ticket_count_ranked FROM c
"""

LAG_PREVIOUS_SQL = f"""
WITH m AS ({AGG_SUM_SQL})
SELECT *, lag(sum_price) OVER (ORDER BY ticket_per_month NULLS FIRST) AS previous_month FROM m
"""

MONTH_BUCKET_SQL = f"""
SELECT transaction_id, date_of_purchase, {sq.month('date_of_purchase')} AS month_of_purchase FROM rail_tickets
"""

DELAY_MINUTES_SQL = f"""
SELECT transaction_id, arrival_time, actual_arrival_time, CAST({sq.delay()} AS INTEGER) AS delay_minutes
FROM rail_tickets
"""

LEAD_DAYS_SQL = f"SELECT transaction_id, CAST({sq.lead()} AS INTEGER) AS lead_days FROM rail_tickets"

DAY_OF_WEEK_SQL = """
SELECT transaction_id, date_of_journey, CAST(dayofweek(date_of_journey) + 1 AS INTEGER) AS day_of_week
FROM rail_tickets
"""

DAY_NAME_SQL = "SELECT transaction_id, date_of_journey, dayname(date_of_journey) AS day_name FROM rail_tickets"
