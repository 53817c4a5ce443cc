"""Punctuality per train: tickets of one scheduled arrival are put together, so that a full train counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from railsight.functions import time_seconds
from railsight.plans import cleaning, sqltext as sq

TRAIN = ["departure_station", "arrival_destination", "scheduled_arrival"]

#: What tells a ticket's train and outcome, and the id that tells copies of a ticket from other tickets.
TICKET_FIELDS = ["transaction_id", "departure_station", "arrival_destination", "date_of_journey", "arrival_time",
                 "actual_arrival_time", "journey_status"]


def train_runs(tickets: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per train, with the status that most of its tickets have and their lower median delay.

    A train is a route and a scheduled arrival; tickets that lack either are
    left out. Tickets are counted per train, status and delay before they are
    compared, so a task holds a train's distinct outcomes, never its tickets.
    """
    scheduled = (F.col("date_of_journey").cast("timestamp_ntz")
                 + F.make_dt_interval(secs=time_seconds("arrival_time").cast("decimal(18,6)")))
    outcomes = (cleaning.clean_tickets(tickets.select(*TICKET_FIELDS), stations).withColumn("scheduled_arrival", scheduled)
                .dropna(subset=TRAIN).groupBy(*TRAIN, "journey_status", "delay_minutes").agg(F.count("*").alias("n")))
    train, status = Window.partitionBy(*TRAIN), Window.partitionBy(*TRAIN, "journey_status")
    timed = F.when(F.col("delay_minutes").isNotNull(), F.col("n"))
    up_to = status.orderBy("delay_minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_status = F.col("journey_status").isNotNull()
    # Dealt by train once and sorted by status and delay first, outcomes serve all windows without another shuffle or sort.
    ranked = outcomes.repartition(*TRAIN).withColumn("timed_so_far", F.sum(timed).over(up_to)).withColumns({
        "timed": F.sum(timed).over(status),
        "place": F.when(has_status, F.struct(-F.sum("n").over(status), "journey_status"))})
    ranked = ranked.withColumn("usual", F.min("place").over(train)["journey_status"])
    is_usual = F.col("journey_status") == F.col("usual")
    return ranked.groupBy(*TRAIN).agg(
        F.sum("n").alias("ticket_count"), F.first("usual").alias("journey_status"),
        F.coalesce(F.sum(F.when(~is_usual, F.col("n"))), F.lit(0)).cast("bigint").alias("conflicting_tickets"),
        F.min(F.when(is_usual & (2 * F.col("timed_so_far") >= F.col("timed")), F.col("delay_minutes"))).alias("delay_minutes"))


# Reference statement (DuckDB).
TRAIN_RUNS_SQL = f"""
WITH c AS ({cleaning.CLEAN_TICKET_TABLE_SQL}),
t AS (SELECT *, date_of_journey::TIMESTAMP + to_seconds({sq.secs('arrival_time')}) AS scheduled_arrival FROM c
      WHERE departure_station IS NOT NULL AND arrival_destination IS NOT NULL AND date_of_journey IS NOT NULL
        AND {sq.secs('arrival_time')} IS NOT NULL),
a AS (SELECT {", ".join(TRAIN)}, journey_status, count(*) AS n, quantile_disc(delay_minutes, 0.5) AS delay_minutes
      FROM t WHERE journey_status IS NOT NULL GROUP BY ALL),
s AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY {", ".join(TRAIN)} ORDER BY n DESC, journey_status) = 1),
g AS (SELECT {", ".join(TRAIN)}, count(*) AS ticket_count, count(journey_status) AS known FROM t GROUP BY ALL)
SELECT {", ".join(TRAIN)}, ticket_count, journey_status, known - coalesce(n, 0) AS conflicting_tickets, delay_minutes
FROM g LEFT JOIN s USING ({", ".join(TRAIN)})
"""
