"""Top-k and best-of-group selection with deterministic tie-breaking.

``top_k`` numbers rows with ``row_number`` and keeps ranks up to k. Spark
recognises the pattern (``InferWindowGroupLimit``) and puts a
``WindowGroupLimit`` in front of the shuffle, so each map task forwards at
most k rows per group. ``best_per_group`` (k = 1) needs no window at all: it
is a hash aggregate over a struct whose field order encodes the ranking, with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_key(name: str, descending: bool = False) -> Column:
    """Ordering on a column with nulls last, either direction."""
    c = F.col(name)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def top_k(df: DataFrame, k: int | None, order: Sequence[Column], rank_col: str,
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank rows 1, 2, 3 ... within each partition and keep ranks up to ``k``.

    ``order`` must end with enough keys to make the order total, so the
    result does not depend on partitioning. ``k=None`` keeps every row.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


def best_per_group(df: DataFrame, group_by: Sequence[str], rank_fields: Sequence[Column],
                   keep: Sequence[str]) -> DataFrame:
    """One row per group: the row whose ``rank_fields`` struct is smallest.

    ``rank_fields`` are compared left to right; make larger-is-better measures
    negative and put ``isNull`` flags before nullable tie-breakers to sort
    nulls last. ``keep`` names the columns carried from the winning row.
    """
    fields = [f.alias(f"_r{i}") for i, f in enumerate(rank_fields)]
    fields += [F.col(c).alias(c) for c in keep]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*group_by).agg(best).select(*group_by, *[F.col(f"_best.{c}").alias(c) for c in keep])
