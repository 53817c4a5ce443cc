"""Removal of passages that a corpus repeats, to the byte.

Every string of PASSAGE_BYTES bytes belongs to a context: the stretch of
neighbouring strings whose smallest KEY_BYTES-byte hash is the same. Equal
strings have equal smallest hashes, so repeats can only lie in contexts of one
key. Contexts that occur twice as a whole are settled by counting; of the
others that share a key, one copy each is taken apart by suffix sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from railsight.llm.batches import read_table, small_batches, texts
from railsight.llm.suffixes import sort_suffixes
from railsight.session import work_dir

PASSAGE_BYTES = 200
KEY_BYTES = 32
#: Contexts whose suffixes one group sorts, about.
SORTED_CONTEXTS = 4000
#: Hash buckets that mark documents to be read again; sent to all tasks.
MARKED_BUCKETS = 1 << 19


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


_BYTE_HASHES = _mixed(np.arange(1, 257, dtype=np.uint64))


def text_contexts(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each context's strings start, its key, and whether it could repeat a string within itself."""
    hashes = _BYTE_HASHES[np.frombuffer(data, np.uint8)]
    step = 1
    while step < KEY_BYTES:
        hashes = _mixed(hashes[:-step] * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:])
        step *= 2
    window = PASSAGE_BYTES - KEY_BYTES + 1
    least, step = hashes, 1
    while step * 2 <= window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = window - step
    least = np.minimum(least[:len(least) - rest], least[rest:])
    going_on = least[1:] == least[:-1]
    starts = np.append(0, np.flatnonzero(~going_on) + 1)
    # The least hash is a string's first one, and is met again in the next string.
    again = np.flatnonzero(going_on & (hashes[:len(going_on)] == least[:-1]))
    within = np.zeros(len(starts), bool)
    within[np.searchsorted(starts, again, "right") - 1] = True
    return starts, least[starts].view(np.int64), within


def contexts(df: DataFrame) -> DataFrame:
    """A row for each context: doc_id, first and last start of its strings, key, digest of its bytes, within."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            parts = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
                data = text.encode()
                if len(data) < PASSAGE_BYTES:
                    continue
                first, key, within = text_contexts(data)
                last = np.append(first[1:] - 1, len(data) - PASSAGE_BYTES)
                digest = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(
                    first.tolist(), (last + PASSAGE_BYTES).tolist())), np.uint64, len(first)).view(np.int64)
                parts.append((np.full(len(first), doc, np.int64), first.astype(np.int32), last.astype(np.int32), key, digest, within))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                                 ["doc_id", "first", "last", "key", "digest", "within"])

    return df.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, first int, last int, key bigint, digest bigint, within boolean")


def _unsettled_texts(df: DataFrame, asked: DataFrame) -> DataFrame:
    """The bytes of the contexts in ``asked``, cut from their documents.

    Documents that surely have none are left out before the join, by a table
    of at most MARKED_BUCKETS numbers.
    """
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(MARKED_BUCKETS)).cast("int")
    marked = asked.select(bucket("doc_id").alias("bucket")).distinct()
    read = df.select("doc_id", "text", bucket("doc_id").alias("bucket")).join(F.broadcast(marked), "bucket", "left_semi")
    wanted = asked.groupBy("doc_id").agg(F.collect_list(F.struct("bin", "key", "copies", "first", "last")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = []
            for doc, text, own in zip(batch.column("doc_id").to_pylist(), texts(batch, "text"), batch.column("wanted").to_pylist()):
                data = text.encode()
                rows += [(w["bin"], w["key"], w["copies"], doc, w["first"], data[w["first"]:w["last"] + PASSAGE_BYTES]) for w in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["bin", "key", "copies", "doc_id", "first", "bytes"])

    return read.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        cut, "bin int, key bigint, copies bigint, doc_id bigint, first int, bytes binary")


def _repeated_starts(table: pa.Table) -> pa.Table:
    """Runs of strings that occur twice in a group's contexts; those of contexts with copies are known already."""
    own = table.column("bytes").to_pylist()
    lengths = np.array([len(b) for b in own])
    places = np.cumsum(lengths) - lengths
    counts = lengths - PASSAGE_BYTES + 1
    context = np.repeat(np.arange(len(own)), counts)
    offset = np.arange(len(context)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, same = sort_suffixes(b"".join(own), places[context] + offset, PASSAGE_BYTES)
    repeated = np.zeros(len(order), bool)
    repeated[order] = same | np.append(same[1:], False)
    repeated &= (table.column("copies").to_numpy() == 1)[context]
    at = np.flatnonzero(repeated)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (context[at[1:]] != context[at[:-1]])
    first, last = at[new], at[np.append(new[1:], True)] if len(at) else at
    start = table.column("first").to_numpy()
    return pa.table({"doc_id": pa.array(table.column("doc_id").to_numpy()[context[first]]),
                     "first": pa.array((start[context[first]] + offset[first]).astype(np.int32)),
                     "last": pa.array((start[context[last]] + offset[last]).astype(np.int32))})


def repeated_spans(df: DataFrame) -> DataFrame:
    """For each document with repeated passages, their ``spans`` in its UTF-8 bytes: (start, end), merged and sorted.

    A span is covered by strings of PASSAGE_BYTES bytes that also start
    elsewhere, in the same document or another. Strings never cross
    documents. Rows that share a doc_id hold the same text; a row without a
    doc_id is left out.
    """
    spark = df.sparkSession
    df = df.where("doc_id is not null")
    path = work_dir(spark, "passages")
    contexts(df).write.parquet(f"{path}/contexts")
    every = spark.read.parquet(f"{path}/contexts")
    keys = (every.groupBy("key").agg(F.count("*").alias("n"), (F.min("digest") < F.max("digest")).alias("differ"),
                                     F.max("within").alias("inner")).where("n > 1 or inner"))
    every.join(keys.drop("n"), "key").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    copies = shared.groupBy("key", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("at"),
        F.max(F.col("differ") | F.col("inner")).alias("unsettled"))
    settled = (shared.join(copies.where("copies > 1").select("key", "digest"), ["key", "digest"], "left_semi")
               .select("doc_id", "first", "last"))
    asked = copies.where("unsettled").select("key", "copies", "at.*")
    bins = max(1, round(asked.count() / SORTED_CONTEXTS))
    asked = asked.withColumn("bin", F.pmod(F.xxhash64("key"), F.lit(bins)).cast("int"))
    found = (_unsettled_texts(df, asked).groupBy("bin")
             .applyInArrow(_repeated_starts, "doc_id bigint, first int, last int"))
    runs = settled.union(found).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("first").alias("start"), (F.col("last") + PASSAGE_BYTES).alias("end")))).alias("runs"))
    # Sorted runs that meet or overlap become one.
    empty = F.array().cast("array<struct<start:int,end:int>>")
    merged = F.aggregate("runs", F.struct(empty.alias("done"), F.col("runs")[0].alias("open")), lambda all_, run: F.when(
        run["start"] <= all_["open"]["end"],
        F.struct(all_["done"].alias("done"), F.struct(all_["open"]["start"].alias("start"), F.greatest(
            all_["open"]["end"], run["end"]).alias("end")).alias("open"))).otherwise(
        F.struct(F.concat(all_["done"], F.array(all_["open"])).alias("done"), run.alias("open"))),
        lambda all_: F.concat(all_["done"], F.array(all_["open"])))
    return runs.select("doc_id", merged.alias("spans"))


def _without_spans(data: Column, spans: Column) -> Column:
    """The bytes of ``data`` outside ``spans``."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(data)))
    parts = F.zip_with(ends, starts, lambda end, start: F.struct(end.alias("a"), start.alias("b")))
    return F.aggregate(parts, F.lit("").cast("binary"),
                       lambda all_, p: F.concat(all_, F.substring(data, p["a"] + 1, p["b"] - p["a"])))


def remove_repeated_passages(df: DataFrame) -> DataFrame:
    """``df`` with ``spans``, as repeated_spans gives them (null if none), and ``left``: the text's other bytes.

    A null text counts as the empty one. Other columns are kept, but for any
    of these names.
    """
    names = [c for c in df.columns if c not in ("spans", "left")]
    joined = df.select(*names).join(repeated_spans(df), "doc_id", "left")
    data = F.coalesce("text", F.lit("")).cast("binary")
    return joined.select(*names, "spans", F.when(F.col("spans").isNull(), data).otherwise(
        _without_spans(data, F.col("spans"))).alias("left"))


def remove_passages_from_text(df: DataFrame) -> DataFrame:
    """``df`` with repeated passages taken out of ``text``.

    A character stays whole if a span covers just some of its bytes. Texts
    without repeated passages, null ones too, stay as they are. Other columns
    are kept.
    """
    data = F.col("text").cast("binary")

    def inner_bytes(at: Column, step: int) -> Column:
        """How many bytes from ``at`` on, going by ``step``, continue a character; there are three at most."""
        count = F.lit(0)
        for k in (2, 1, 0):
            count = F.when(F.hex(F.substring(data, at + k * step + 1, 1)).between("80", "BF"), count + 1).otherwise(0)
        return count

    whole = F.transform("__spans", lambda s: F.struct((s["start"] + inner_bytes(s["start"], 1)).alias("start"),
                                                    (s["end"] - inner_bytes(s["end"], -1)).alias("end")))
    left = _without_spans(data, whole).cast("string")
    spans = repeated_spans(df).withColumnRenamed("spans", "__spans")
    return df.join(spans, "doc_id", "left").select(
        *(F.when(F.col("__spans").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else F.col(c) for c in df.columns))


def document_passages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur twice."""
    cleaned = remove_repeated_passages(read_table(spark, dataset_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("left")).alias("n_removed"),
                          F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
                          F.sha2("left", 256).alias("kept_sha256"))
