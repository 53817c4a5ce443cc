"""Removal of lines that a corpus repeats, judged by windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from railsight.llm.batches import read_table

WINDOW_LINES = 3
_BLANK = r"^[\x20\x09-\x0D]*$"


def line_windows(df: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """A row for each window of consecutive lines: doc_id, the positions of its lines, two hashes of its content.

    Blank lines are left out before windows are formed.
    """
    lines = F.filter(
        F.transform(F.split("text", "\n", -1), lambda line, at: F.struct(line.alias("line"), at.alias("at"))),
        lambda x: ~x["line"].rlike(_BLANK))
    starts = F.when(F.size("lines") >= window_lines, F.sequence(F.lit(0), F.size("lines") - window_lines))

    def window(start):
        own = [F.get("lines", start + k) for k in range(window_lines)]
        return F.struct(F.array(*(x["at"] for x in own)).alias("lines"),
                        F.xxhash64(*(x["line"] for x in own)).alias("hash"),
                        F.xxhash64(F.lit("second"), *(x["line"] for x in own)).alias("hash2"))

    return (df.select("doc_id", lines.alias("lines"))
            .select("doc_id", F.explode(F.transform(starts, window)).alias("w"))
            .select("doc_id", "w.*"))


def repeated_lines(df: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """For each document with lines to remove, the ``runs`` (first, last) of their positions, from 0.

    Windows are compared over all documents. The first place of a window, by
    doc_id and position, stays; every later place is covered, and covered
    positions are merged. Hot windows are counted before they are shuffled.
    """
    windows = line_windows(df, window_lines)
    place = F.struct("doc_id", F.col("lines")[0].alias("at"))
    repeated = (windows.groupBy("hash", "hash2").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    later = windows.join(repeated, ["hash", "hash2"]).where(place > F.col("first"))
    covered = later.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("lines")))).alias("at"))
    firsts = F.filter("at", lambda x, k: (k == 0) | (F.get("at", k - 1) != x - 1))
    lasts = F.filter("at", lambda x, k: (k == F.size("at") - 1) | (F.get("at", k + 1) != x + 1))
    return covered.select("doc_id", F.arrays_zip(firsts.alias("first"), lasts.alias("last")).alias("runs"),
                          F.size("at").cast("long").alias("n_removed_lines"))


def remove_repeated_lines(df: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """``df`` with repeated lines taken out of ``text``, and how many were (``n_removed_lines``).

    Lines end at ``\\n`` and must be equal to the byte. Null texts stay null,
    texts of fewer than three lines that aren't blank stay as they are, and a
    text of which every line is removed becomes empty. Rows that share a doc_id
    hold the same text and count as one; a row without a doc_id stays as it is.
    Other columns are kept.
    """
    removed = repeated_lines(df.select("doc_id", "text"), window_lines).select(
        "doc_id", F.col("runs").alias("__runs"), F.col("n_removed_lines").alias("__n_removed"))
    names = [c for c in df.columns if c != "n_removed_lines"]
    left = F.filter(F.split("text", "\n", -1), lambda _, at: ~F.exists(
        "__runs", lambda run: at.between(run["first"], run["last"])))
    return (df.select(*names).join(removed, "doc_id", "left")
            .withColumn("text", F.when(F.col("__runs").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .select(*names, F.coalesce("__n_removed", F.lit(0)).alias("n_removed_lines")))


def deduplicated_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents, or earlier parts of it, hold too."""
    documents = read_table(spark, dataset_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents)
