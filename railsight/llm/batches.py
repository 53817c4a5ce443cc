"""Helpers for work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

BATCH_BYTES = 4_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
ASCII_LOWER = str.maketrans(UPPER, LOWER)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the session's Python workers, once for each application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="railsight-code-")), f"{package.name}.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent))
    context.addPyFile(target)
    _shipped.add(context.applicationId)


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{dataset_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``most`` bytes of ``column``, or one row if that is longer.

    A batch that Spark hands over holds a fixed number of rows, however long
    their texts are; slices keep what a task derives from them small.
    """
    for batch in batches:
        values = batch.column(column)
        start = size = 0
        for k, n in enumerate(pc.binary_length(values).to_pylist()):
            n = n or 0
            if size and size + n > most:
                yield batch.slice(start, k - start)
                start, size = k, 0
            size += n
        if start < len(values):
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column's values, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def even_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """At most ``rows`` rows, spread evenly over the hashes of ``keys``; the same ones on every run.

    Rows that surely lie beyond the sample are left out where they are read,
    so what tasks send to the driver does not grow with their number.
    """
    place = F.xxhash64(*keys)
    share = 2 * rows / max(df.count(), 1)
    if share < 1:
        df = df.where(F.pmod(place, F.lit(1 << 30)) < int(share * (1 << 30)))
    return df.orderBy(F.pmod(place, F.lit(1 << 30)), *keys).limit(rows)
