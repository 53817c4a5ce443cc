"""One clean row per ticket: official station names, tidy status labels, delays that are right past midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from railsight.plans import sqltext as sq
from railsight.plans.base import CANCELLED, DELAYED, ON_TIME, delay_col

CLEAN_COLUMNS = ["transaction_id", "date_of_purchase", "time_of_purchase", "purchase_type", "payment_method", "ticket_class",
                 "ticket_type", "price", "departure_station", "departure_region", "arrival_destination", "arrival_region",
                 "date_of_journey", "arrival_time", "actual_arrival_time", "delay_minutes", "journey_status",
                 "reason_for_delay", "loaded_at"]


def label_key(c: str) -> Column:
    """A label without regard to case and white space, to match variants by."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def _official_names(stations: DataFrame, prefix: str) -> DataFrame:
    """One official name and region for each key, so that a join never multiplies tickets."""
    least = stations.where("station_name is not null").groupBy(label_key("station_name").alias(f"{prefix}_key")).agg(
        F.min(F.struct("station_name", "region")).alias(prefix))
    return least


def clean_tickets(tickets: DataFrame, stations: DataFrame) -> DataFrame:
    """Each ticket once, with stations and status spelled as listed; labels that match nothing stay as they are.

    Copies are found by comparing all columns of ``tickets``, so a caller that
    needs only some of them should select those and the transaction id first.
    Columns that ``tickets`` lacks are left out of the result.
    """
    joined = tickets.distinct()
    for prefix, column in (("_from", "departure_station"), ("_to", "arrival_destination")):
        joined = joined.join(_official_names(stations, prefix), label_key(column) == F.col(f"{prefix}_key"), "left")
    status = F.col("journey_status")
    for label in (ON_TIME, DELAYED, CANCELLED):
        status = F.when(label_key("journey_status") == label.lower(), label).otherwise(status)
    cleaned = joined.withColumns({
        "departure_station": F.coalesce("_from.station_name", "departure_station"), "departure_region": F.col("_from.region"),
        "arrival_destination": F.coalesce("_to.station_name", "arrival_destination"), "arrival_region": F.col("_to.region"),
        "delay_minutes": delay_col(wrap_midnight=True), "journey_status": status})
    return cleaned.select(*(c for c in CLEAN_COLUMNS if c in cleaned.columns))


def unlisted_stations(tickets: DataFrame, stations: DataFrame) -> DataFrame:
    """Station texts that match no listed station, with the number of tickets that name them."""
    ends = F.array_distinct(F.array("departure_station", "arrival_destination"))
    named = (tickets.select("transaction_id", "departure_station", "arrival_destination").distinct()
             .select(F.explode(ends).alias("station_text")).groupBy("station_text").agg(F.count(F.lit(1)).alias("ticket_count")))
    return named.where("station_text is not null").join(
        _official_names(stations, "_listed"), label_key("station_text") == F.col("_listed_key"), "left_anti")


# Reference statement (DuckDB).
def _key(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"


CLEAN_TICKET_TABLE_SQL = f"""
WITH s AS (SELECT {_key('station_name')} AS k, min(station_name) AS station_name FROM stations GROUP BY 1),
l AS (SELECT DISTINCT s.k, s.station_name, x.region FROM s JOIN stations x ON x.station_name = s.station_name)
SELECT DISTINCT t.transaction_id, date_of_purchase, time_of_purchase, purchase_type, payment_method, ticket_class, ticket_type,
  price, coalesce(a.station_name, departure_station) AS departure_station, a.region AS departure_region,
  coalesce(b.station_name, arrival_destination) AS arrival_destination, b.region AS arrival_region, date_of_journey,
  arrival_time, actual_arrival_time, {sq.wrapped_delay()} AS delay_minutes,
  CASE {_key('journey_status')} WHEN 'on time' THEN 'On Time' WHEN 'delayed' THEN 'Delayed' WHEN 'cancelled' THEN 'Cancelled'
    ELSE journey_status END AS journey_status, reason_for_delay, loaded_at
FROM rail_tickets t LEFT JOIN l a ON a.k = {_key('departure_station')} LEFT JOIN l b ON b.k = {_key('arrival_destination')}
"""
