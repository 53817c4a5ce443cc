"""The canonical ticket view and the per-ticket derived fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railsight.functions import (
    day_type,
    lead_days,
    month_label,
    time_band,
    time_seconds,
    weekday_name,
)
from railsight.plans.base import delay_col
from railsight.plans.sqltext import delay as _delay_sql
from railsight.plans.sqltext import secs as _secs


def ticket_scan(tickets: DataFrame) -> DataFrame:
    """Tickets with their three time-of-day texts read as seconds since midnight.

    Every row is kept; labels keep their case and spaces. Unreadable or
    missing times become null.
    """
    return tickets.select(
        "transaction_id", "date_of_purchase",
        time_seconds("time_of_purchase").alias("purchase_sec"),
        "purchase_type", "payment_method", "ticket_class", "ticket_type", "price",
        "departure_station", "arrival_destination", "date_of_journey",
        time_seconds("arrival_time").alias("arrival_sec"),
        time_seconds("actual_arrival_time").alias("actual_arrival_sec"),
        "journey_status", "reason_for_delay", "loaded_at",
    )


def tickets_enriched(tickets: DataFrame) -> DataFrame:
    """Each ticket with the fields the analyses derive: month, band, day, delay, lead."""
    return tickets.select(
        "transaction_id",
        month_label("date_of_purchase").alias("month_of_purchase"),
        time_band(time_seconds("time_of_purchase")).alias("time_of_day"),
        day_type("date_of_journey").alias("day_type"),
        weekday_name("date_of_journey").alias("journey_weekday"),
        delay_col().alias("delay_minutes"),
        lead_days("date_of_purchase", "date_of_journey").cast("int").alias("lead_days"),
    )


def project_columns(tickets: DataFrame) -> DataFrame:
    """Pick, compute and rename columns: ticket type with its booking lead in days."""
    return tickets.select(
        F.col("ticket_type"),
        F.col("date_of_purchase").alias("purchased_on"),
        F.col("date_of_journey").alias("travels_on"),
        lead_days("date_of_purchase", "date_of_journey").alias("lead_days"),
    )


# Reference statements (DuckDB).

TICKET_SCAN_SQL = f"""
SELECT transaction_id, date_of_purchase, {_secs('time_of_purchase')} AS purchase_sec, purchase_type,
       payment_method, ticket_class, ticket_type, price, departure_station, arrival_destination,
       date_of_journey, {_secs('arrival_time')} AS arrival_sec, {_secs('actual_arrival_time')} AS actual_arrival_sec,
       journey_status, reason_for_delay, loaded_at
FROM rail_tickets
"""

TICKETS_ENRICHED_SQL = f"""
SELECT transaction_id,
       strftime(date_of_purchase, '%Y-%m') AS month_of_purchase,
       CASE WHEN {_secs('time_of_purchase')} BETWEEN 18000 AND 43199 THEN 'Morning'
            WHEN {_secs('time_of_purchase')} BETWEEN 43200 AND 61199 THEN 'Midday'
            WHEN {_secs('time_of_purchase')} BETWEEN 61200 AND 79199 THEN 'Evening'
            ELSE 'Night' END AS time_of_day,
       CASE WHEN isodow(date_of_journey) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       dayname(date_of_journey) AS journey_weekday,
       CAST({_delay_sql()} AS INTEGER) AS delay_minutes,
       CAST(date_of_journey - date_of_purchase AS INTEGER) AS lead_days
FROM rail_tickets
"""

PROJECT_COLUMNS_SQL = """
SELECT ticket_type, date_of_purchase AS purchased_on, date_of_journey AS travels_on,
       CAST(date_of_journey - date_of_purchase AS INTEGER) AS lead_days
FROM rail_tickets
"""
