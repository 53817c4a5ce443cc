"""The tree of conversations that begin alike, and what sharing their beginnings would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from railsight.llm.batches import ship_package
from railsight.session import work_dir

#: Columns of a matrix of turns; longer conversations go on in further matrices.
WIDTH = 8
#: Ids of equal conversations that are joined to one text before they are digested.
CHUNK_IDS = 8192
WORDS = r"[^\x20\x09-\x0D]+"
EMPTY_SHA256 = hashlib.sha256().hexdigest()
_PAD = np.iinfo(np.int64).min

_COUNTS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_LINKS = ("sequence", "shard", "node", "parent", "words")
_NODES = ", ".join(f"{c} bigint" for c in (*_COUNTS, *_LINKS)) + ", path binary, above binary"


def turn_lists(df: DataFrame) -> DataFrame:
    """For each conv_id its ``turns`` in order, each as two hashes of role and text and the number of the text's words.

    Turns without a number come first, and those with one number are ordered
    by role and text, null counting as empty. Rows without a conv_id are left
    out. A conversation's list is held whole, 24 bytes a turn.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = df.where("conv_id is not null").select("conv_id", "turn", empty("role"), empty("text"))
    own = F.struct(F.xxhash64("role", "text").alias("one"), F.xxhash64(F.lit(1), "role", "text").alias("two"),
                   F.regexp_count("text", F.lit(WORDS)).cast("bigint").alias("words"))
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text", own.alias("own"))))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: t["own"]).alias("turns"))


def equal_conversations(lists: DataFrame) -> DataFrame:
    """For each distinct list of turns: the smallest ``conv_id`` that has it, how many do, and a digest of all of them.

    Ids are sorted over ranges, so those of one very common conversation are
    spread over tasks; just the texts they are joined to meet in one, where
    they are digested as they stream by.
    """
    keys = ["one", "two"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, ids = (c.to_numpy() for c in batch.columns)
            change = np.flatnonzero((one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1
            starts = np.unique(np.concatenate([[0], change, np.arange(0, len(ids), CHUNK_IDS)])) if len(ids) else change
            ends = np.append(starts[1:], len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(one[starts]), pa.array(two[starts]), pa.array(ids[starts]), pa.array(ends - starts),
                 pa.array([",".join(map(str, ids[s:e].tolist())) for s, e in zip(starts, ends)], pa.string())],
                [*keys, "conv_id", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n", "ends_sha256"]
        key, own, state = None, [0, 0], hashlib.sha256()
        done: list[tuple] = []
        for batch in batches:
            for one, two, first, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == (one, two):
                    state.update(b",")
                else:
                    if key:
                        done.append((*own, state.hexdigest()))
                    key, own, state = (one, two), [first, 0], hashlib.sha256()
                state.update(ids.encode())
                own[1] += n
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], digested)
            done = []
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*own, state.hexdigest())))], digested)

    digested = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])
    sequence = lists.select(F.xxhash64("turns").alias("one"), F.xxhash64(F.lit(1), "turns").alias("two"), "conv_id")
    return (sequence.repartitionByRange(*keys, "conv_id").sortWithinPartitions(*keys, "conv_id")
            .mapInArrow(join, "one bigint, two bigint, conv_id bigint, n bigint, ids string")
            .repartition(*keys).sortWithinPartitions(*keys, "conv_id")
            .mapInArrow(digest, "conv_id bigint, n bigint, ends_sha256 string"))


def padded(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at: int, pad: int) -> np.ndarray:
    """A matrix of the lists' values from place ``at`` on, a list in each row, filled up with ``pad``."""
    places = at + np.arange(WIDTH)
    inside = places < lengths[:, None]
    found = np.full(inside.shape, pad, np.int64)
    found[inside] = flat[(starts[:, None] + places)[inside]]
    return found


def list_order(flat: list[np.ndarray], starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The order of lists by their values, shorter ones first; the last values are sorted first, as digits are."""
    parts = np.maximum(-(-lengths // WIDTH), 1)
    order = np.empty(0, np.int64)
    for k in range(int(parts.max(initial=1)) - 1, -1, -1):
        own = np.concatenate([np.flatnonzero(parts == k + 1), order])
        columns = [padded(f, starts[own], lengths[own], k * WIDTH, _PAD) for f in flat]
        order = own[np.lexsort([c[:, j] for j in range(WIDTH - 1, -1, -1) for c in reversed(columns)])]
    return order


def shard_nodes(ids: np.ndarray, copies: np.ndarray, lengths: np.ndarray, one: np.ndarray, two: np.ndarray,
                words: np.ndarray) -> dict[str, np.ndarray]:
    """The nodes of distinct conversations, from the root down; ``edge`` marks those that other shards may have too.

    Conversations are sorted, so a node's members stand together: it starts
    where any turn up to its own differs from the row above. Sums over
    subtrees leave out what edge nodes themselves add.
    """
    starts = np.cumsum(lengths) - lengths
    order = list_order([one, two], starts, lengths)
    ids, copies, lengths, starts = ids[order], copies[order], lengths[order], starts[order]
    last = len(ids) - 1
    levels = [{"conv_id": [ids.min()], "n_convs": [copies.sum()], "parent": [-1], "words": [0], "one": [0], "two": [0],
               "sequence": [ids[0]], "ended": [lengths[0] == 0], "edge": [True], "depth": [0]}]
    count, above = 1, np.zeros(len(ids), np.int64)
    for at in range(0, int(lengths.max()), WIDTH):
        rows = np.flatnonzero(lengths > at)
        first, second, spoken = (padded(f, starts[rows], lengths[rows], at, 0) for f in (one, two, words))
        inside = at + np.arange(WIDTH) < lengths[rows][:, None]
        changes = np.ones(inside.shape, bool)
        changes[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (inside[1:] != inside[:-1])
        changes[1:, 0] |= above[rows[1:]] != above[rows[:-1]]
        begins = np.logical_or.accumulate(changes, axis=1)
        for j in range(WIDTH):
            begin = np.flatnonzero(begins[:, j])
            end = np.append(begin[1:], len(rows))
            real = inside[begin, j]
            if not real.any():
                break
            own = begin[real]
            levels.append({
                "conv_id": np.minimum.reduceat(ids[rows], begin)[real], "n_convs": np.add.reduceat(copies[rows], begin)[real],
                "parent": above[rows[own]], "words": spoken[own, j], "one": first[own, j], "two": second[own, j],
                "sequence": ids[rows[own]], "ended": lengths[rows[own]] == at + j + 1,
                "edge": (rows[own] == 0) | (rows[end[real] - 1] == last), "depth": np.full(len(own), at + j + 1)})
            number = np.where(real, count + np.cumsum(real) - 1, -1)
            above[rows] = np.repeat(number, end - begin)
            count += len(own)
    nodes = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    inner = ~nodes["edge"]
    nodes["n_children"] = np.bincount(nodes["parent"][inner], minlength=count)
    nodes["n_leaves"] = (inner & (nodes["n_children"] == 0)).astype(np.int64)
    nodes["saved_tokens"] = np.where(inner, (nodes["n_convs"] - 1) * nodes["words"], 0)
    ends = np.cumsum([len(level["depth"]) for level in levels])
    for begin, end in zip(ends[-2::-1], ends[:0:-1]):  # from the deepest level up
        own = begin + np.flatnonzero(inner[begin:end])
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(nodes[name], nodes["parent"][own], nodes[name][own])
    return nodes


def _shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a partition; where another shard may know more of the parent, its place instead of its conv_id."""
    given = [b for b in batches if b.num_rows]
    if not given:
        return
    table = pa.Table.from_batches(given).combine_chunks()
    turns = table.column("turns").combine_chunks()
    nodes = shard_nodes(table.column("conv_id").to_numpy(), table.column("n").to_numpy(), turns.value_lengths().to_numpy().astype(np.int64),
                        *(turns.flatten().field(k).to_numpy() for k in range(3)))
    parent, edge = nodes["parent"], nodes["edge"]
    paths = {-1: b""}
    for k in np.flatnonzero(edge).tolist():
        paths[k] = hashlib.sha256(paths[int(parent[k])] + b"%d %d" % (nodes["one"][k], nodes["two"][k])).digest()
    nodes |= {"parent_conv_id": nodes["conv_id"][parent], "node": np.arange(len(parent)),
              "shard": np.full(len(parent), TaskContext.get().partitionId())}
    unknown = {"parent_conv_id": edge[parent] | (parent < 0), "sequence": ~nodes["ended"]}
    own = np.where(edge, np.arange(len(parent)), -2)
    yield pa.RecordBatch.from_arrays(
        [*(pa.array(nodes[c].astype(np.int64), mask=unknown.get(c)) for c in (*_COUNTS, *_LINKS)),
         pa.array([paths.get(k) for k in own.tolist()], pa.binary()),
         pa.array([paths[int(parent[k])] if k >= 0 else None for k in own.tolist()], pa.binary())],
        [*_COUNTS, *_LINKS, "path", "above"])


def _merged_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edge nodes of all shards made whole. Each keeps its row, but just one row of a node has its counts."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    whole: dict[bytes, dict] = {}
    for row in sorted(rows, key=lambda r: r["depth"]):
        own = whole.setdefault(row["path"], row)
        if own is not row:
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                own[name] += row[name]
            own["conv_id"] = min(own["conv_id"], row["conv_id"])
            own["sequence"] = row["sequence"] if own["sequence"] is None else own["sequence"]
    for own in reversed(whole.values()):  # from the deepest level up
        own["n_leaves"] += not own["n_children"]
        own["saved_tokens"] += (own["n_convs"] - 1) * own["words"]
        if own["above"]:
            above = whole[own["above"]]
            own["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            for name in ("n_leaves", "saved_tokens"):
                above[name] += own[name]
    found = [row if whole[row["path"]] is row else {"shard": row["shard"], "node": row["node"], "conv_id": whole[row["path"]]["conv_id"]}
             for row in rows]
    names = (*_COUNTS, *_LINKS)
    if found:
        yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in found], pa.int64()) for n in names], list(names))


def prefix_tree(lists: DataFrame) -> DataFrame:
    """The nodes of the tree of conversations: a node for each distinct beginning, of no turns (the root) to all of them.

    ``lists`` has a ``conv_id`` and its ``turns``, as ``turn_lists`` gives them,
    each conv_id once. A node's members are the conversations that begin so.
    Columns: ``conv_id`` (the smallest member) and ``depth`` (turns) name the
    node; ``parent_conv_id`` (null for the root); ``n_convs`` members;
    ``n_children``; ``n_leaves``, the childless nodes of its subtree, itself
    included; ``saved_tokens``, the words of that subtree's turns that needn't be
    processed again if each node is processed once; ``ends_sha256``, a digest
    of the sorted ids of members that end here, joined by commas.
    Conversations without turns end at the root. Without conversations there
    are no nodes.

    Distinct conversations are sorted over ranges of their turns. Each range
    builds its part of the tree from one sorted matrix of turns. Only nodes on
    the paths of a range's first and last conversation can lie in several
    ranges; these are put together in one task, two paths a range.
    """
    spark = lists.sparkSession
    ship_package(spark)
    path = work_dir(spark, "prefix_tree")
    lists.select("conv_id", "turns").write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")
    equal_conversations(lists).write.parquet(f"{path}/equal")
    equal = spark.read.parquet(f"{path}/equal")
    lists.join(equal.select("conv_id", "n"), "conv_id").write.parquet(f"{path}/distinct")
    key = F.transform("turns", lambda t: F.struct(t["one"], t["two"]))
    (spark.read.parquet(f"{path}/distinct").select("conv_id", "n", "turns").repartitionByRange(key)
     .mapInArrow(_shard_rows, _NODES).write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")
    whole = ", ".join(f"{c} bigint" for c in (*_COUNTS, *_LINKS))
    nodes.where("path is not null").repartition(1).mapInArrow(_merged_edges, whole).write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    places = edges.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("above_id"))
    inner = (nodes.where("path is null").drop("path", "above").join(places, ["shard", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id")))
    found = inner.select(*_COUNTS, "sequence").union(edges.where("n_convs is not null").select(*_COUNTS, "sequence"))
    ends = equal.select(F.col("conv_id").alias("sequence"), "ends_sha256")
    return found.join(ends, "sequence", "left").select(
        *_COUNTS, F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
