"""Groups of tables that readers switch to as one.

A version is written to a folder of its own, table by table. Only then an
empty file, whose name holds the version's number and folder, is added to the
list of versions; that single step makes all of its tables current. A run
that stops before it changes nothing for readers, and can simply be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own, own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def listed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and folder of every complete version, the current one last."""
    path, files = _file_system(spark, f"{root}/versions")
    if not files.exists(path):
        return []
    names = (status.getPath().getName().split("-", 1) for status in files.listStatus(path))
    return sorted((int(number), f"{root}/data/{folder}") for number, folder in names)


def read_version(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table of the current version; None before the first one is complete."""
    versions = listed_versions(spark, root)
    return spark.read.parquet(f"{versions[-1][1]}/{table}") if versions else None


def write_version(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> tuple[str, str]:
    """Write the tables and make them current together; returns their folder and the file that lists it.

    The tables may be made from those of the current version, which stay.
    """
    folder = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{root}/data/{folder}/{name}")
    number = max((n for n, _ in listed_versions(spark, root)), default=-1) + 1
    listed, files = _file_system(spark, f"{root}/versions/{number:012d}-{folder}")
    files.mkdirs(listed.getParent())
    files.createNewFile(listed)
    return f"{root}/data/{folder}", listed.toString()


class RunningVersions:
    """Writes version after version of a result that is updated all the time.

    Of the versions that it wrote itself it removes all but the last few,
    which readers may still be at. Those of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, root: str, kept: int = 3):
        self.spark, self.root, self.kept = spark, root, kept
        self._own: list[tuple[str, str]] = []

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        self._own.append(write_version(self.spark, self.root, tables))
        while len(self._own) > self.kept:
            for own in reversed(self._own.pop(0)):
                path, files = _file_system(self.spark, own)
                files.delete(path, True)
