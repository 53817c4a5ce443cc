"""Attach table-wide totals to every group of an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_grand_totals(groups: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, for each ``source -> target`` pair, the sum of ``source`` over all groups.

    Summing the per-group partial sums and counts gives the exact table-wide
    figure from the same single scan: no second read of the table and no
    join. The window has no partition key, so it must only ever see an
    aggregate whose row count is bounded (groups, not tickets).
    """
    w = Window.partitionBy()
    out = groups
    for source, target in columns.items():
        out = out.withColumn(target, F.sum(source).over(w))
    return out
