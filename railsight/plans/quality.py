"""Data-quality reports over the raw ticket table, run before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railsight.functions import is_time_text, pct_text, short_hour
from railsight.operators import unpivot_one_row
from railsight.plans import sqltext as sq
from railsight.plans.base import CANCELLED, DELAYED, ON_TIME, is_status

LABEL_COLUMNS = [
    "purchase_type", "payment_method", "ticket_class", "ticket_type",
    "departure_station", "arrival_destination", "journey_status", "reason_for_delay",
]

TIME_COLUMNS = ["time_of_purchase", "arrival_time", "actual_arrival_time"]


def canonical_label(c: F.Column) -> F.Column:
    """Label trimmed of surrounding white space, inner runs made one space, lower-cased."""
    squeezed = F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.lower(squeezed)


def label_variant_report(tickets: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct label value with its canonical form and how many raw variants share it.

    The label columns are stacked into (column, value) pairs inside the scan
    stage and counted with a two-phase aggregate, so only distinct values
    reach the shuffle.
    """
    cols = columns or LABEL_COLUMNS
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    values = tickets.select(pairs.alias("_p")).select("_p.*").filter(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    values = values.withColumn("canonical", canonical_label(F.col("value")))
    variants = Window.partitionBy("column_name", "canonical")
    return values.select("column_name", "value", "canonical", "row_count",
                         F.count(F.lit(1)).over(variants).alias("variant_count"))


def duplicate_ticket_report(tickets: DataFrame) -> DataFrame:
    """Transaction ids that occur on more than one ticket row, with the number of rows."""
    return tickets.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def time_text_quality(tickets: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null, unreadable and single-digit-hour time texts per time column, from one aggregate."""
    cols = columns or TIME_COLUMNS
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.count_if(F.col(c).isNotNull() & ~is_time_text(c)).alias(f"i{i}"),
            F.count_if(F.coalesce(short_hour(c), F.lit(False))).alias(f"s{i}"),
        ]
    one = tickets.agg(*aggs)
    rows = [(c, [f"n{i}", f"i{i}", f"s{i}"]) for i, c in enumerate(cols)]
    return unpivot_one_row(one, rows, "column_name", ["null_count", "invalid_count", "short_hour_count"])


def status_consistency_check(tickets: DataFrame) -> DataFrame:
    """Rows whose fields contradict each other, counted per kind, all kinds listed."""
    checks = {
        "delayed_without_arrival": is_status(DELAYED) & F.col("actual_arrival_time").isNull(),
        "cancelled_with_arrival": is_status(CANCELLED) & F.col("actual_arrival_time").isNotNull(),
        "on_time_with_reason": is_status(ON_TIME) & F.col("reason_for_delay").isNotNull(),
        "journey_before_purchase": F.col("date_of_journey") < F.col("date_of_purchase"),
        "loaded_after_journey": F.to_date(F.col("loaded_at")) > F.col("date_of_journey"),
    }
    one = tickets.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"c{i}") for i, p in enumerate(checks.values())])
    rows = [(name, [f"c{i}"]) for i, name in enumerate(checks)]
    return unpivot_one_row(one, rows, "check_name", ["row_count"])


def late_load_report(tickets: DataFrame) -> DataFrame:
    """Tickets that reached the table after their journey date, per load day and departure station.

    A ticket is late when the calendar date of ``loaded_at`` is after its
    journey date; a null journey date is never late. Only (load day,
    station) groups holding a late ticket are listed, each with every ticket
    loaded there that day for scale, the late share and the largest number
    of days late. Late rows are the ones an event-time stream with a
    watermark would drop, so this shows how far behind the loads run.
    """
    load_day = F.to_date(F.col("loaded_at"))
    days_late = F.datediff(load_day, F.col("date_of_journey"))
    late = F.coalesce(days_late > 0, F.lit(False))
    groups = tickets.groupBy(load_day.alias("load_day"), "departure_station").agg(
        F.count(F.lit(1)).alias("loaded_count"), F.count_if(late).alias("late_count"),
        F.max(F.when(late, days_late)).alias("max_days_late"))
    return groups.filter(F.col("late_count") > 0).select(
        "load_day", "departure_station", "loaded_count", "late_count",
        pct_text("late_count", "loaded_count").alias("late_pct"), "max_days_late")


# Reference statements (DuckDB).
LABEL_VARIANT_REPORT_SQL = "WITH v AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, {c} AS value FROM rail_tickets WHERE {c} IS NOT NULL" for c in LABEL_COLUMNS
) + """
), g AS (
  SELECT column_name, value, count(*) AS row_count,
         lower(regexp_replace(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS canonical
  FROM v GROUP BY 1, 2
)
SELECT column_name, value, canonical, row_count,
       count(*) OVER (PARTITION BY column_name, canonical) AS variant_count
FROM g
"""

DUPLICATE_TICKET_REPORT_SQL = """
SELECT transaction_id, count(*) AS copies FROM rail_tickets GROUP BY 1 HAVING count(*) >= 2
"""

TIME_TEXT_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches(trim({c}), {sq.TIME_RE})) AS invalid_count,
       count(*) FILTER (WHERE regexp_matches(trim({c}), {sq.TIME_RE}) AND length(trim({c})) = 7)
         AS short_hour_count
FROM rail_tickets""" for c in TIME_COLUMNS)

STATUS_CONSISTENCY_CHECK_SQL = """
SELECT 'delayed_without_arrival' AS check_name,
       count(*) FILTER (WHERE journey_status = 'Delayed' AND actual_arrival_time IS NULL) AS row_count FROM rail_tickets
UNION ALL SELECT 'cancelled_with_arrival',
       count(*) FILTER (WHERE journey_status = 'Cancelled' AND actual_arrival_time IS NOT NULL) FROM rail_tickets
UNION ALL SELECT 'on_time_with_reason',
       count(*) FILTER (WHERE journey_status = 'On Time' AND reason_for_delay IS NOT NULL) FROM rail_tickets
UNION ALL SELECT 'journey_before_purchase',
       count(*) FILTER (WHERE date_of_journey < date_of_purchase) FROM rail_tickets
UNION ALL SELECT 'loaded_after_journey',
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > date_of_journey) FROM rail_tickets
"""

LATE_LOAD_REPORT_SQL = f"""
WITH g AS (
  SELECT CAST(loaded_at AS DATE) AS load_day, departure_station, count(*) AS loaded_count,
         count(*) FILTER (WHERE CAST(loaded_at AS DATE) > date_of_journey) AS late_count,
         max(CASE WHEN CAST(loaded_at AS DATE) > date_of_journey
                  THEN CAST(loaded_at AS DATE) - date_of_journey END) AS max_days_late
  FROM rail_tickets GROUP BY 1, 2
)
SELECT load_day, departure_station, loaded_count, late_count, {sq.pct('late_count', 'loaded_count')} AS late_pct,
       max_days_late
FROM g WHERE late_count > 0
"""
