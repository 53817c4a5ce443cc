"""Schemas and readers of the ticket, journey-update and upload tables.

Schemas are stated, never inferred: inference costs an extra pass over the
files and can drift between files. Timestamps are wall-clock values without a
zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKET_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date_of_purchase", T.DateType()),
    T.StructField("time_of_purchase", T.StringType()),
    T.StructField("purchase_type", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("ticket_class", T.StringType()),
    T.StructField("ticket_type", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("departure_station", T.StringType()),
    T.StructField("arrival_destination", T.StringType()),
    T.StructField("date_of_journey", T.DateType()),
    T.StructField("arrival_time", T.StringType()),
    T.StructField("actual_arrival_time", T.StringType()),
    T.StructField("journey_status", T.StringType()),
    T.StructField("reason_for_delay", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]

UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("journey_status", T.StringType()),
    T.StructField("actual_arrival_time", T.StringType()),
    T.StructField("reason_for_delay", T.StringType()),
])

STATION_SCHEMA = T.StructType([T.StructField("station_name", T.StringType()), T.StructField("region", T.StringType())])

# The fifteen ticket fields of an export line, in file order, all as text.
UPLOAD_FIELDS = TICKET_COLUMNS[:-1]

UPLOAD_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in UPLOAD_FIELDS]
)


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """The ticket table as stored: one row per sold ticket, repeats kept."""
    return spark.read.schema(TICKET_SCHEMA).parquet(path)


def read_journey_updates(spark: SparkSession, path: str) -> DataFrame:
    """Journey outcome corrections, one row per update message."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station list: official names and their regions."""
    return spark.read.schema(STATION_SCHEMA).parquet(path)


def read_ticket_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Lines of ticket export files, every ticket field as untyped text."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The streaming file source watches a folder or a glob. A path naming one
    file becomes a glob that matches exactly that file.
    """
    from railsight.session import is_file

    stripped = path.rstrip("/")
    if is_file(spark, stripped):
        head, last = stripped[:-1], stripped[-1]
        return f"{head}[{last}]"
    return path
