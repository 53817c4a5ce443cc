"""The nightly refresh: new ticket exports and journey corrections become a new version of the ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from railsight.functions import month_label
from railsight.plans.base import CANCELLED, DELAYED, count_status
from railsight.plans.updates import latest_updates, merge_journey_updates, orphan_updates
from railsight.plans.uploads import ticket_upload_load, ticket_upload_rejects
from railsight.sources import TICKET_COLUMNS
from railsight.sources.versions import write_version


def refreshed_tickets(tickets: DataFrame, uploads: DataFrame, updates: DataFrame) -> DataFrame:
    """All tickets and those that only the exports have, each with its latest outcome.

    ``from_upload`` and ``corrected`` tell which rows are new and which have
    updates. New rows take the latest ``loaded_at`` of the table, so that a
    repeated refresh gives the same rows.
    """
    loaded = tickets.agg(F.max("loaded_at").alias("loaded_at"))
    new = (ticket_upload_load(uploads).drop("file_name", "line_no")
           .join(tickets.select("transaction_id"), "transaction_id", "left_anti").join(F.broadcast(loaded))
           .select(*TICKET_COLUMNS, F.lit(True).alias("from_upload")))
    every = tickets.select(*TICKET_COLUMNS, F.lit(False).alias("from_upload")).unionByName(new)
    return merge_journey_updates(every, updates, kept=["from_upload"], hit="corrected")


def refresh_ticket_table(spark: SparkSession, tickets: DataFrame, uploads: DataFrame, updates: DataFrame, root: str) -> str:
    """Write ``tickets``, the ``rejects`` of the exports and the ``orphans`` among the updates as one new version below ``root``.

    Readers see all three change at once, when the last is complete. After a
    stop the refresh is run again as a whole. Returns the version's folder.
    """
    table = refreshed_tickets(tickets, uploads, updates)
    known = tickets.select("transaction_id").unionByName(ticket_upload_load(uploads).select("transaction_id"))
    return write_version(spark, root, {"tickets": table, "rejects": ticket_upload_rejects(uploads),
                                       "orphans": orphan_updates(known, updates)})[0]


def refresh_summary(refreshed: DataFrame) -> DataFrame:
    """What each purchase month of a refreshed table holds, and how much of it is new or corrected."""
    return refreshed.groupBy(month_label("date_of_purchase").alias("month_of_purchase")).agg(
        F.count("*").alias("ticket_count"), F.sum("price").alias("revenue"),
        count_status(DELAYED).alias("delayed_count"), count_status(CANCELLED).alias("cancelled_count"),
        F.count_if("from_upload").alias("appended_count"), F.count_if("corrected").alias("corrected_count"))
