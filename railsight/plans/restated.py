"""What later corrections of journey outcomes change: refunds owed, and delay rates reported before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from railsight.functions import month_label, round_ratio
from railsight.plans import sqltext as sq
from railsight.plans.base import CANCELLED, DELAYED, delay_col, is_status
from railsight.plans.updates import JOURNEY_STATUS_HISTORY_SQL, journey_status_history

#: Minutes late from which half the price is owed, and from which all of it.
HALF_REFUND, FULL_REFUND = 30, 60


def refund_owed() -> Column:
    """The refund for a journey's outcome: all or half of the price, else 0."""
    late = F.when(is_status(DELAYED), delay_col(wrap_midnight=True))
    half = F.round(F.col("price") / 2, 2)
    owed = F.when(is_status(CANCELLED) | (late >= FULL_REFUND), F.col("price")).when(late >= HALF_REFUND, half)
    return F.coalesce(F.when(F.col("price") > 0, owed), F.lit(0)).cast("decimal(12,2)")


def delay_refund_ledger(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """A posting for each version of a ticket's outcome that changes the refund owed for it.

    ``amount`` is the change and ``balance`` what is owed from then on, so a
    ticket's amounts add up to its last balance.
    """
    history = journey_status_history(tickets.where("transaction_id is not null"), updates, kept=["price", "arrival_time"])
    before = F.lag("balance", 1, 0).over(Window.partitionBy("transaction_id").orderBy("version"))
    return (history.withColumn("balance", refund_owed())
            .withColumn("amount", (F.col("balance") - before).cast("decimal(12,2)")).where("amount <> 0")
            .select("transaction_id", "version", F.col("valid_from").alias("posted_at"), "amount", "balance"))


def _monthly_changes(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """By month and purchase month: tickets that became known, delayed ones more or less, and changed ones."""
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    own = tickets.select(
        "transaction_id", month("loaded_at").alias("month"),
        F.struct(F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit(None).cast("bigint").alias("update_id"), "journey_status").alias("told"),
        F.struct(month("loaded_at").alias("loaded"), month_label("date_of_purchase").alias("month_of_purchase")).alias("ticket")).distinct()
    issued = (updates.groupBy("transaction_id", month("updated_at").alias("month"))
              .agg(F.max(F.struct("updated_at", "update_id", "journey_status")).alias("told"))
              .withColumn("ticket", F.lit(None).cast(own.schema["ticket"].dataType)))
    ticket = Window.partitionBy("transaction_id")
    # What was told before a ticket was loaded counts from the month of its loading.
    states = (own.union(issued).withColumn("ticket", F.max("ticket").over(ticket)).where("ticket is not null")
              .groupBy("transaction_id", F.greatest("month", "ticket.loaded").alias("month"), "ticket.month_of_purchase")
              .agg(F.max("told").alias("told"))
              .withColumn("delayed", F.coalesce(F.col("told.journey_status") == DELAYED, F.lit(False)).cast("int")))
    before = F.lag("delayed").over(ticket.orderBy("month"))
    return states.withColumn("before", before).groupBy("month", "month_of_purchase").agg(
        F.count_if(F.col("before").isNull()).alias("loaded"),
        F.sum(F.col("delayed") - F.coalesce("before", F.lit(0))).alias("delayed"),
        F.count_if(F.col("before") != F.col("delayed")).alias("restated"))


def delay_rate_as_reported(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Each purchase month's delay rate as it stood at the end of every month in which data came in.

    Tickets enter only in months that change their state. Those changes are
    summed by month, and running totals over them give what each report knew.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month").alias("month")
    reports = tickets.select(month("loaded_at")).distinct().union(updates.select(month("updated_at")).distinct()).distinct()
    changes = _monthly_changes(tickets, updates)
    # Every purchase month gets a row for each report month, so that unchanged figures are reported again.
    grid = (changes.select("month_of_purchase").distinct()
            .withColumn("month", F.explode(reports.agg(F.collect_set("month")).scalar())))
    same = F.col("g.month_of_purchase").eqNullSafe(F.col("c.month_of_purchase")) & (F.col("g.month") == F.col("c.month"))
    so_far = Window.partitionBy("month_of_purchase").orderBy("month")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    known = (grid.alias("g").join(changes.alias("c"), same, "left")
             .select("g.*", "loaded", "delayed", F.coalesce("restated", F.lit(0)).alias("restated_count"))
             .withColumns({"ticket_count": total("loaded"), "delayed_count": total("delayed")}).where("ticket_count > 0"))
    return known.select(
        month_label("month").alias("report_month"), "month_of_purchase", "ticket_count", "delayed_count",
        round_ratio("delayed_count", "ticket_count", 2, multiplier=100).cast("decimal(5,2)").alias("delay_pct"), "restated_count")


# Reference statements (DuckDB).
DELAY_REFUND_LEDGER_SQL = f"""
WITH h AS ({JOURNEY_STATUS_HISTORY_SQL}),
v AS (SELECT h.*, t.price, t.arrival_time FROM h JOIN (SELECT DISTINCT transaction_id, price, arrival_time FROM rail_tickets) t USING (transaction_id)),
d AS (SELECT *, {sq.wrapped_delay()} AS late FROM v),
o AS (SELECT *, CAST(CASE WHEN price IS NULL OR price < 0 THEN 0 WHEN journey_status = 'Cancelled' THEN price
        WHEN journey_status = 'Delayed' AND late >= 60 THEN price
        WHEN journey_status = 'Delayed' AND late >= 30 THEN ((price * 100)::BIGINT + 1) // 2 * 0.01::DECIMAL(3,2)
        ELSE 0 END AS DECIMAL(12,2)) AS balance FROM d),
p AS (SELECT *, balance - coalesce(lag(balance) OVER (PARTITION BY transaction_id ORDER BY version), 0) AS amount FROM o)
SELECT transaction_id, version, valid_from AS posted_at, amount, balance FROM p WHERE amount <> 0
"""

DELAY_RATE_AS_REPORTED_SQL = f"""
WITH m AS (SELECT DISTINCT date_trunc('month', x)::DATE AS m
           FROM (SELECT loaded_at AS x FROM rail_tickets UNION ALL SELECT updated_at FROM journey_updates)),
r AS (SELECT m, row_number() OVER (ORDER BY m) AS k FROM m),
t AS (SELECT DISTINCT transaction_id, strftime(date_of_purchase, '%Y-%m') AS p, journey_status, loaded_at FROM rail_tickets),
s AS (SELECT r.m, r.k, t.transaction_id, t.p, coalesce(
        CASE WHEN count(u.update_id) > 0 THEN arg_max(coalesce(u.journey_status, ''), (u.updated_at, u.update_id))
             ELSE any_value(t.journey_status) END = 'Delayed', false) AS late
      FROM r JOIN t ON t.loaded_at < r.m + INTERVAL 1 MONTH
      LEFT JOIN journey_updates u ON u.transaction_id = t.transaction_id AND u.updated_at < r.m + INTERVAL 1 MONTH
      GROUP BY ALL)
SELECT strftime(a.m, '%Y-%m') AS report_month, a.p AS month_of_purchase, count(*) AS ticket_count,
  count(*) FILTER (a.late) AS delayed_count, {sq.rr('100 * count(*) FILTER (a.late)', 'count(*)', 2, 'DECIMAL(5,2)')} AS delay_pct,
  count(*) FILTER (a.late <> b.late) AS restated_count
FROM s a LEFT JOIN s b ON b.transaction_id = a.transaction_id AND b.k = a.k - 1 GROUP BY a.m, a.p
"""
