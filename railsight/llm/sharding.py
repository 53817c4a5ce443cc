"""Even shards on a consistent-hash ring: what overflows a full shard goes on clockwise."""

from __future__ import annotations

import json
from bisect import bisect_left
from math import ceil

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from railsight.llm.batches import read_table

#: Equal parts of the ring. Rows are counted and numbered in each of them.
CELL_BITS = 14
#: Virtual nodes of a shard.
POINTS = 64

Piece = tuple[int, int, int, int, int]


def ring_points(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """The ring's virtual nodes in clockwise order: (cell, shard)."""
    place = lambda shard, k: xxhash.xxh3_64_intdigest(f"{shard}/{k}") >> (64 - CELL_BITS)
    return sorted((place(shard, k), shard) for shard in range(shards) for k in range(points))


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """How many rows each shard may hold: its even share, and ``slack`` times that beyond it."""
    if slack:
        return [ceil(rows * (1 + slack) / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def deal_clockwise(counts: dict[int, int], nodes: list[tuple[int, int]], room: list[int]) -> list[Piece]:
    """Where the rows of each cell go, as pieces (cell, shard, rows of the cell before, rows, rows of the shard before).

    Cells belong to the next virtual node. Each node first takes what is its
    own; what doesn't fit moves on by one node at a time.
    """
    left, held = list(room), [0] * len(room)
    waiting: list[list[tuple[int, int, int]]] = [[] for _ in nodes]
    for cell, rows in sorted(counts.items()):
        waiting[bisect_left(nodes, (cell, -1)) % len(nodes)].append((cell, 0, rows))
    pieces = []
    for hop in range(len(nodes)):
        for home, queue in enumerate(waiting):
            shard = nodes[(home + hop) % len(nodes)][1]
            while queue and left[shard]:
                cell, before, rows = queue.pop(0)
                taken = min(rows, left[shard])
                pieces.append((cell, shard, before, taken, held[shard]))
                left[shard] -= taken
                held[shard] += taken
                if taken < rows:
                    queue.insert(0, (cell, before + taken, rows - taken))
    return pieces


def ring_position(key: str, other: str | None) -> Column:
    """A row's place on the ring, by its key; rows without one are spread by ``other``."""
    return F.xxhash64(key) if other is None else F.when(F.col(key).isNull(), F.xxhash64(other)).otherwise(F.xxhash64(key))


def shard_rows(df: DataFrame, shards: int, key: str = "doc_id", other: str | None = None, slack: float = 0.0,
               points: int = POINTS) -> DataFrame:
    """``df`` with the ``shard`` of each row and its ``slot`` there, both counted from 0.

    A row's key gives its place on a ring; the next virtual node clockwise
    names its shard, or, where that is full, the next one with room. No shard
    holds more than 1 + ``slack`` times the mean, rounded up; without slack the
    shards' row counts differ by one at most. The more slack, the fewer rows
    move when a shard is added. Rows with one key are placed next to each
    other. Every row is kept, repeated ones and those without a key included;
    columns named ``shard`` or ``slot`` are replaced. Rows travel with all
    their columns, so leave texts out and join them by key.

    The driver sees one count for each of the ring's cells, whose number is fixed.
    """
    kept = df.drop("shard", "slot")
    cell = F.shiftrightunsigned(ring_position(key, other), 64 - CELL_BITS).cast("int")
    counts = dict(kept.groupBy(cell.alias("cell")).count().collect())
    pieces = deal_clockwise(counts, ring_points(shards, points), capacities(sum(counts.values()), shards, slack))
    schema = "array<struct<__cell:int,shard:int,__before:bigint,__rows:bigint,__held:bigint>>"
    names = ("__cell", "shard", "__before", "__rows", "__held")
    table = df.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps([dict(zip(names, p)) for p in pieces])), schema)))
    order = Window.partitionBy("__cell").orderBy(ring_position(key, other), *(c for c in (key, other) if c))
    numbered = kept.withColumn("__cell", cell).withColumn("__rank", F.row_number().over(order) - 1)
    own = (F.col("__rank") >= F.col("__before")) & (F.col("__rank") < F.col("__before") + F.col("__rows"))
    return (numbered.join(F.broadcast(table), "__cell").where(own)
            .select(*kept.columns, "shard", (F.col("__held") + F.col("__rank") - F.col("__before")).alias("slot")))


def document_shards(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, dataset_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(documents, 16, other="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
