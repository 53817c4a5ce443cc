"""A live board of disrupted journeys per hour and station, from the stream of journey updates.

What each update reports is kept once, in a folder for its day. A batch adds
to these folders and then counts the days anew that it touched, so late and
repeated updates are counted right without any state in the stream, and a
batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from railsight.plans.base import CANCELLED, DELAYED, count_status
from railsight.sources import UPDATE_SCHEMA
from railsight.sources.versions import RunningVersions, read_version
from railsight.streaming.jobs import RESULT, read_stream, run_stream

_REPORTS = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("transaction_id", T.StringType()),
    T.StructField("departure_station", T.StringType()), T.StructField("alert_hour", T.TimestampNTZType()),
    T.StructField("journey_status", T.StringType()), T.StructField("alert_day", T.DateType())])


def disruption_reports(updates: DataFrame, tickets: DataFrame) -> DataFrame:
    """Updates that report a delay or cancellation of a known ticket, with its departure station."""
    hour = F.date_trunc("hour", "updated_at").cast("timestamp_ntz")
    stations = tickets.select("transaction_id", "departure_station")
    return (updates.where(F.col("journey_status").isin(DELAYED, CANCELLED)).join(stations, "transaction_id")
            .withColumn("alert_hour", hour).withColumn("alert_day", F.to_date("updated_at"))
            .select(*_REPORTS.names).distinct())


def station_alerts(reports: DataFrame) -> DataFrame:
    """Delayed and cancelled updates and the distinct tickets among them, per hour and departure station."""
    place = ["alert_hour", "departure_station"]
    tickets = reports.drop("alert_day").distinct().groupBy(*place, "transaction_id").agg(
        count_status(DELAYED).alias("delayed"), count_status(CANCELLED).alias("cancelled"))
    return tickets.groupBy(*place).agg(F.sum("delayed").alias("delayed_updates"), F.sum("cancelled").alias("cancelled_updates"),
                                       F.count("*").alias("ticket_count"))


def add_alert_batch(spark: SparkSession, batch: DataFrame, tickets: DataFrame, board_path: str, versions: RunningVersions) -> None:
    """Keep a batch's reports and renew the board for their days; all other days are taken over."""
    batch = batch.persist()  # the stream's own input, which is read twice
    try:
        days = [r[0] for r in batch.select(F.to_date("updated_at")).distinct().collect()]
        disruption_reports(batch, tickets).write.mode("append").partitionBy("alert_day").parquet(f"{board_path}/reports")
    finally:
        batch.unpersist()
    reports = spark.read.schema(_REPORTS).parquet(f"{board_path}/reports")
    board = station_alerts(reports.where(F.col("alert_day").isin(days)))
    before = read_version(spark, board_path, RESULT)
    if before is not None:
        board = board.unionByName(before.where(~F.to_date("alert_hour").isin(days)))
    versions.write({RESULT: board})


def run_station_alerts(spark: SparkSession, source: str, tickets: DataFrame, board_path: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None):
    """Keep the board up to date from the stream of journey updates; ``read_result`` gives its current state.

    A batch costs in proportion to the days it touches: new updates touch the
    latest one or two. The tickets are read anew for each batch.
    """
    versions = RunningVersions(spark, board_path)
    writer = read_stream(spark, UPDATE_SCHEMA, source, max_files).writeStream.foreachBatch(
        lambda batch, _batch_id: add_alert_batch(spark, batch, tickets, board_path, versions))
    return run_stream(writer, available_now, checkpoint)


# Reference statement (DuckDB) for the state reached after all updates have been streamed.
STREAMING_STATION_ALERTS_SQL = """
SELECT date_trunc('hour', u.updated_at)::TIMESTAMP AS alert_hour, t.departure_station,
       count(*) FILTER (WHERE u.journey_status = 'Delayed') AS delayed_updates,
       count(*) FILTER (WHERE u.journey_status = 'Cancelled') AS cancelled_updates,
       count(DISTINCT u.transaction_id) AS ticket_count
FROM (SELECT DISTINCT * FROM journey_updates) u
JOIN (SELECT DISTINCT transaction_id, departure_station FROM rail_tickets) t USING (transaction_id)
WHERE u.journey_status IN ('Delayed', 'Cancelled') GROUP BY 1, 2
"""
