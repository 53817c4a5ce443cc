"""Turn a one-row aggregate into one row per measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_one_row(df: DataFrame, rows: Sequence[tuple[str, Sequence[str]]],
                    key_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Expand a single-row frame into one row per ``(key, [columns...])`` entry.

    Each entry names the key value and the columns of ``df`` that fill
    ``value_cols`` on its row, in order.
    """
    structs = [
        F.struct(F.lit(key).alias(key_col), *[F.col(c).alias(v) for c, v in zip(cols, value_cols)])
        for key, cols in rows
    ]
    return df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
