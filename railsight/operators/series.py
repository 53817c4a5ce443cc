"""Change on the previous row and running totals over ordered aggregates.

These windows run over rows that are already aggregated (one per month, or
per route and month), never over raw tickets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row_change(df: DataFrame, order: Sequence[Column], value: str, previous_col: str,
                        change_col: str | None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the previous row's ``value`` and ``value`` minus it.

    The previous row is the previous row present: gaps in the series are not
    filled. Both columns are null on the first row of each partition.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    out = df.withColumn(previous_col, F.lag(value).over(w))
    if change_col:
        out = out.withColumn(change_col, F.col(value) - F.col(previous_col))
    return out


def running_total(df: DataFrame, order: Sequence[Column], value: str, total_col: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the sum of ``value`` over this and all earlier rows."""
    base = Window.partitionBy(*partition_by) if partition_by else Window
    w = base.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(total_col, F.sum(value).over(w))
