"""Streaming jobs: deduplicated ingest, latest-status upsert, running aggregates.

Every job takes a checkpoint location. Progress (source offsets, operator
state, sink commits) is kept there, so a stopped job restarted with the same
location continues where it stopped without losing or repeating input.
``available_now=True`` processes everything present and stops, which is how
a scheduled incremental run uses these jobs; ``False`` keeps them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railsight.functions import month_label
from railsight.plans.base import CANCELLED, DELAYED, count_status
from railsight.plans.updates import OUTCOME_FIELDS, latest_updates
from railsight.sources import TICKET_SCHEMA, UPDATE_SCHEMA, stream_path
from railsight.sources.versions import RunningVersions, read_version

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state on local disk (RocksDB) instead of the JVM heap, unless chosen otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, schema: T.StructType, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(spark, source))


def run_stream(writer, available_now: bool, checkpoint: str):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_ticket_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None):
    """Append each transaction id's first row to a ticket table, never twice.

    The ids already written live in the streaming deduplication state, held
    in RocksDB and checkpointed with the query, so the check does not rescan
    the table. No watermark is set: a copy arriving any time later is still
    recognised, and no row is dropped for lateness. The Parquet sink commits
    each batch in its metadata log exactly once.
    """
    _use_rocksdb_state(spark)
    stream = read_stream(spark, TICKET_SCHEMA, source, max_files).dropDuplicates(["transaction_id"])
    writer = stream.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return run_stream(writer, available_now, checkpoint)


# A compaction folds the deltas into a new base after this many batches.
STATUS_COMPACT_EVERY = 8

#: The table that holds a running result, in each of its versions.
RESULT = "result"

_STATUS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("update_id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    *[T.StructField(c, T.StringType()) for c in OUTCOME_FIELDS],
])


def _numbered(n: int, prefix: str) -> str:
    return f"{prefix}{n:012d}"


def _complete_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the ``<prefix><n>`` subfolders of ``folder`` whose write committed (``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit() \
                and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[len(prefix):]))
    return sorted(found)


def _status_inputs(spark: SparkSession, table_path: str, through: int | None = None) -> tuple[bool, list[str]]:
    """The committed folders that make up the table: the newest base and the deltas after it.

    With ``through``, only a base older than batch ``through`` and deltas up
    to it are taken, which are the inputs of the compaction at that batch.
    Returns whether a base is among them, and their paths.
    """
    root = table_path.rstrip("/")
    bases = _complete_numbers(spark, f"{root}/base", "v")
    deltas = _complete_numbers(spark, f"{root}/delta", "b")
    if through is not None:
        bases = [v for v in bases if v < through]
        deltas = [b for b in deltas if b <= through]
    base = bases[-1] if bases else -1
    paths = [f"{root}/base/{_numbered(base, 'v')}"] if bases else []
    paths += [f"{root}/delta/{_numbered(b, 'b')}" for b in deltas if b > base]
    return bool(bases), paths


def _reduce_status(spark: SparkSession, has_base: bool, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], _STATUS_SCHEMA)
    rows = spark.read.schema(_STATUS_SCHEMA).parquet(*paths)
    if has_base and len(paths) == 1:
        return rows
    return latest_updates(rows)


def read_status_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-status table, one row per transaction id.

    The newest committed base is combined with the deltas written after it
    and reduced by the latest-wins rule: a two-phase aggregate by
    transaction id, so a read costs one shuffle of the base and the recent
    deltas. A folder whose write has not committed is ignored, so a reader
    never sees half of a batch or of a compaction.
    """
    return _reduce_status(spark, *_status_inputs(spark, table_path))


def compact_status_table(spark: SparkSession, table_path: str, version: int) -> None:
    """Fold the newest older base and the deltas up to batch ``version`` into base ``version``.

    Readers keep using the previous base and the deltas until the new base
    has committed. Older bases and deltas stay in place and are no longer
    read; removing them is left to the table's retention policy.
    """
    merged = _reduce_status(spark, *_status_inputs(spark, table_path, through=version))
    merged.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/base/{_numbered(version, 'v')}")


def merge_status_batch(spark: SparkSession, batch: DataFrame, table_path: str, batch_id: int,
                       compact_every: int = STATUS_COMPACT_EVERY) -> None:
    """Upsert one batch of updates into the current-status table (merge on read).

    The batch is reduced to its latest update per ticket and written as the
    delta of its batch id, so a batch costs in proportion to the batch, not
    to the table. Every ``compact_every`` batches the deltas are folded into
    a new base. A batch replayed after a restart has the same id and the
    same input, so it rewrites the same delta and the same base; the
    latest-wins rule is idempotent, so nothing is applied twice.
    """
    latest_updates(batch).write.mode("overwrite").parquet(
        f"{table_path.rstrip('/')}/delta/{_numbered(batch_id, 'b')}")
    if (batch_id + 1) % max(1, compact_every) == 0:
        compact_status_table(spark, table_path, batch_id)


def run_latest_journey_status(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                              available_now: bool = True, max_files: int | None = None,
                              compact_every: int = STATUS_COMPACT_EVERY):
    """Stream journey updates into a current-status table keyed by transaction id.

    The table belongs to this query's checkpoint, as a file sink's output
    does: its folders are named by the query's batch ids.
    """
    stream = read_stream(spark, UPDATE_SCHEMA, source, max_files)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_status_batch(spark, batch, table_path, batch_id, compact_every))
    return run_stream(writer, available_now, checkpoint)


def _running_result(spark: SparkSession, path: str):
    """Makes each batch's result the current version, so that readers always find a whole one."""
    versions = RunningVersions(spark, path)
    return lambda batch, _batch_id: versions.write({RESULT: batch})


def read_result(spark: SparkSession, path: str) -> DataFrame | None:
    """The current result of a job that keeps running totals; None before its first batch."""
    return read_version(spark, path, RESULT)


def monthly_revenue_totals(stream: DataFrame) -> DataFrame:
    """Running ticket count, revenue and delayed count per purchase month."""
    return stream.groupBy(month_label("date_of_purchase").alias("month_of_purchase")).agg(
        F.count(F.lit(1)).alias("ticket_count"), F.sum("price").alias("revenue"),
        count_status(DELAYED).alias("delayed_count"))


def run_monthly_revenue(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                        available_now: bool = True, max_files: int | None = None):
    """Keep per-month running totals from the ticket stream in a result table.

    The totals live in the aggregation state; after each batch the whole
    (small: one row per month) result becomes current, see ``read_result``.
    Late rows simply add to their month, since no watermark closes a month.
    """
    stream = read_stream(spark, TICKET_SCHEMA, source, max_files)
    writer = monthly_revenue_totals(stream).writeStream.outputMode("complete") \
        .foreachBatch(_running_result(spark, result_path))
    return run_stream(writer, available_now, checkpoint)


def daily_station_counts(stream: DataFrame) -> DataFrame:
    """Tickets, delays and cancellations per one-day window of load time and departure station."""
    agg = stream.groupBy(F.window("loaded_at", "1 day").alias("w"), "departure_station").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        count_status(DELAYED).alias("delayed_count"),
        count_status(CANCELLED).alias("cancelled_count"))
    return agg.select(F.to_date(F.col("w.start")).alias("load_day"), "departure_station",
                      "ticket_count", "delayed_count", "cancelled_count")


def run_daily_station_delay(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                            available_now: bool = True, max_files: int | None = None):
    """Daily event-time windows on load time per departure station, from the ticket stream.

    No watermark is set, so a row loaded long after others still lands in its
    own load day; the result (one row per day and station) becomes current
    after each batch, see ``read_result``.
    """
    stream = read_stream(spark, TICKET_SCHEMA, source, max_files)
    writer = daily_station_counts(stream).writeStream.outputMode("complete") \
        .foreachBatch(_running_result(spark, result_path))
    return run_stream(writer, available_now, checkpoint)


# Reference statements (DuckDB) for the state reached after the whole table has been streamed.
TICKET_STREAM_INGEST_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS k FROM rail_tickets
) WHERE k = 1
"""

STREAMING_MONTHLY_REVENUE_SQL = """
SELECT strftime(date_of_purchase, '%Y-%m') AS month_of_purchase, count(*) AS ticket_count,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
       count(*) FILTER (WHERE journey_status = 'Delayed') AS delayed_count
FROM rail_tickets GROUP BY 1
"""

STREAMING_DAILY_STATION_DELAY_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, departure_station, count(*) AS ticket_count,
       count(*) FILTER (WHERE journey_status = 'Delayed') AS delayed_count,
       count(*) FILTER (WHERE journey_status = 'Cancelled') AS cancelled_count
FROM rail_tickets GROUP BY 1, 2
"""
