"""Writing the ticket table as a folder partitioned by purchase month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railsight.functions import month_label
from railsight.sources import TICKET_SCHEMA

PARTITION_COLUMN = "month_of_purchase"
PARTITIONED_SCHEMA = T.StructType(TICKET_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.StringType())])


def write_partitioned_by_month(tickets: DataFrame, path: str) -> None:
    """Write tickets under ``month_of_purchase=yyyy-MM`` folders.

    Dynamic partition overwrite replaces only the months present in the
    input; other months stay as they were, and writing the same input twice
    leaves one copy. A null purchase date goes to the default (null)
    partition. Rows are rebalanced by month first: a large month is split into
    files of even size and a small one has a single file, however many tasks
    read the input.
    """
    out = tickets.withColumn(PARTITION_COLUMN, month_label("date_of_purchase"))
    (out.hint("rebalance", F.col(PARTITION_COLUMN)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN).parquet(path))


def read_partitioned_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read the month-partitioned ticket folder back with its explicit schema."""
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(path).select(
        *[F.col(f.name) for f in PARTITIONED_SCHEMA.fields])


# Reference statement (DuckDB).
TICKET_TABLE_PARTITIONED_WRITE_SQL = """
SELECT *, strftime(date_of_purchase, '%Y-%m') AS month_of_purchase FROM rail_tickets
"""
