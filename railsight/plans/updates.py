"""Journey outcome corrections: pick the latest update per ticket and merge it.

The latest update of a ticket is the greatest (updated_at, update_id); it is
found with a ``max`` over a struct, which is aggregated partly before the
shuffle. Exact repeated updates carry the same struct and so change
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railsight.sources import TICKET_COLUMNS

OUTCOME_FIELDS = ["journey_status", "actual_arrival_time", "reason_for_delay"]


def latest_updates(updates: DataFrame) -> DataFrame:
    """One row per transaction id with the values of its latest update."""
    latest = updates.groupBy("transaction_id").agg(
        F.max(F.struct("updated_at", "update_id", *OUTCOME_FIELDS)).alias("_u"))
    return latest.select("transaction_id", *[F.col(f"_u.{c}").alias(c)
                                             for c in ["update_id", "updated_at", *OUTCOME_FIELDS]])


def merge_journey_updates(tickets: DataFrame, updates: DataFrame, kept: Sequence[str] = (), hit: str | None = None) -> DataFrame:
    """Tickets with status, arrival and reason taken from their latest update.

    Further columns to keep are named in ``kept``; with ``hit``, a column of
    that name tells which tickets have updates.

    Every ticket row is kept (repeats included); a ticket without an update is
    unchanged. The update side is first reduced to one row per ticket, so the
    join is one-to-many at most and its inputs are shuffled by transaction id,
    which is close to unique and therefore not skewed.
    """
    latest = latest_updates(updates).select(
        "transaction_id", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in OUTCOME_FIELDS])
    joined = tickets.join(latest, "transaction_id", "left")
    cols = []
    for c in TICKET_COLUMNS:
        if c in OUTCOME_FIELDS:
            cols.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(c) for c in kept]
    if hit:
        cols.append(F.col("_hit").isNotNull().alias(hit))
    return joined.select(*cols)


def orphan_updates(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates naming a transaction id that no ticket has, one row per update id.

    Ticket ids are made distinct before the anti join: the partial aggregate
    folds repeated copies of a ticket inside each map task, so an id held by
    many rows reaches the join as one row, and the join reuses the
    aggregate's partitioning by transaction id without another shuffle.
    """
    ids = tickets.select("transaction_id").distinct()
    orphans = updates.join(ids, "transaction_id", "left_anti")
    # Rows sharing an update id are whole copies, so grouping by all three
    # columns leaves one row per update id, as a hash aggregate with no sort.
    return orphans.select("update_id", "transaction_id", "updated_at").distinct()


def write_merged_tickets(tickets: DataFrame, updates: DataFrame, table_path: str, orphans_path: str) -> None:
    """Write the merged ticket table and set the unmatched updates aside.

    Both outputs are replaced whole, so rerunning the merge gives the same
    table. The output path must differ from the input table's path.
    """
    merge_journey_updates(tickets, updates).write.mode("overwrite").parquet(table_path)
    orphan_updates(tickets, updates).write.mode("overwrite").parquet(orphans_path)


def journey_status_history(tickets: DataFrame, updates: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Every version of a ticket's journey outcome, with the time from and to which it held.

    Version 1 is the ticket's own outcome. Updates follow by time; of those
    with one time the greatest id counts, and one that changes nothing makes
    no version, nor does a copy of a ticket; so copies need no shuffle of
    their own. Updates of unknown tickets are left out. Ticket columns named
    in ``kept`` come last, with the ticket's value in each version.
    """
    outcome = F.struct(*OUTCOME_FIELDS).alias("outcome")
    own = tickets.select("transaction_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), outcome,
                         F.lit(True).alias("own"), *kept)
    later = updates.groupBy("transaction_id", "updated_at").agg(
        F.max(F.struct("update_id", *OUTCOME_FIELDS)).alias("u")).select(
        "transaction_id", F.col("updated_at").alias("valid_from"),
        F.struct(*(F.col(f"u.{c}") for c in OUTCOME_FIELDS)).alias("outcome"), F.lit(False).alias("own"),
        *(F.lit(None).cast(tickets.schema[c].dataType).alias(c) for c in kept))
    ticket = Window.partitionBy("transaction_id")
    in_time = ticket.orderBy(F.desc("own"), "valid_from", "outcome")
    changed = (own.union(later)
               .withColumns({"known": F.max("own").over(ticket), "before": F.lag("outcome").over(in_time),
                             **{c: F.first(c).over(in_time) for c in kept}})
               .where("known and not outcome <=> before"))
    return changed.select(
        "transaction_id", F.row_number().over(in_time).alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), "outcome.*", *kept)


# Reference statements (DuckDB).
JOURNEY_STATUS_HISTORY_SQL = """
WITH u AS (SELECT * FROM journey_updates u WHERE transaction_id IN (SELECT transaction_id FROM rail_tickets)
           QUALIFY row_number() OVER (PARTITION BY transaction_id, updated_at ORDER BY update_id DESC) = 1),
a AS (SELECT DISTINCT transaction_id, 0 AS k, NULL::TIMESTAMP AS valid_from, journey_status, actual_arrival_time, reason_for_delay
      FROM rail_tickets
      UNION ALL SELECT transaction_id, 1, updated_at, journey_status, actual_arrival_time, reason_for_delay FROM u),
b AS (SELECT *, lag(journey_status) OVER w AS s, lag(actual_arrival_time) OVER w AS t, lag(reason_for_delay) OVER w AS r
      FROM a WINDOW w AS (PARTITION BY transaction_id ORDER BY k, valid_from)),
c AS (SELECT * FROM b WHERE k = 0 OR s IS DISTINCT FROM journey_status OR t IS DISTINCT FROM actual_arrival_time
        OR r IS DISTINCT FROM reason_for_delay)
SELECT transaction_id, row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to,
  journey_status, actual_arrival_time, reason_for_delay
FROM c WINDOW w AS (PARTITION BY transaction_id ORDER BY k, valid_from)
"""

_LATEST_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, update_id DESC) AS k
  FROM journey_updates
) WHERE k = 1
"""

JOURNEY_UPDATE_MERGE_SQL = f"""
WITH u AS ({_LATEST_SQL})
SELECT t.transaction_id, t.date_of_purchase, t.time_of_purchase, t.purchase_type, t.payment_method,
       t.ticket_class, t.ticket_type, t.price, t.departure_station, t.arrival_destination, t.date_of_journey,
       t.arrival_time,
       CASE WHEN u.transaction_id IS NOT NULL THEN u.actual_arrival_time ELSE t.actual_arrival_time END
         AS actual_arrival_time,
       CASE WHEN u.transaction_id IS NOT NULL THEN u.journey_status ELSE t.journey_status END AS journey_status,
       CASE WHEN u.transaction_id IS NOT NULL THEN u.reason_for_delay ELSE t.reason_for_delay END
         AS reason_for_delay,
       t.loaded_at
FROM rail_tickets t LEFT JOIN u ON t.transaction_id = u.transaction_id
"""

ORPHAN_UPDATES_SQL = """
SELECT DISTINCT update_id, transaction_id, updated_at FROM journey_updates u
WHERE NOT EXISTS (SELECT 1 FROM rail_tickets t WHERE t.transaction_id = u.transaction_id)
"""

LATEST_JOURNEY_STATUS_SQL = f"""
SELECT transaction_id, update_id, updated_at, journey_status, actual_arrival_time, reason_for_delay
FROM ({_LATEST_SQL})
"""
