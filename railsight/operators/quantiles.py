"""Exact quantiles from a distributed value histogram.

Rows are first counted per (group, value). That is a two-phase aggregate,
so a group holding a third of all rows is spread over many tasks by value
and shrinks to one row per distinct value before the shuffle. A cumulative
window per group then runs over distinct values only; their number is
bounded by the value domain (prices in pence, delays in minutes), not by the
row count. No sketch or per-group buffer is ever merged in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantiles(df: DataFrame, group_by: Sequence[str], value: str, quantiles: dict[str, float],
                    count_col: str | None = None) -> DataFrame:
    """Per group, the smallest value v with at least a fraction q of values <= v.

    Null values are ignored; groups without values are absent. ``quantiles``
    maps output column names to fractions in (0, 1]. Comparisons use exact
    integers (cum * den >= num * n), so a fraction on a boundary is not
    subject to floating-point error. ``count_col`` adds the number of values.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_c"))
    part = Window.partitionBy(*group_by) if group_by else Window.partitionBy()
    upto = part.orderBy(F.col(value).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(part))
    aggs = []
    for name, q in quantiles.items():
        frac = Fraction(q).limit_denominator(10 ** 6)
        reached = F.col("_cum") * F.lit(frac.denominator) >= F.col("_n") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    if count_col:
        aggs.append(F.max("_n").alias(count_col))
    return hist.groupBy(*group_by).agg(*aggs)
