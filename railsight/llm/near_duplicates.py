"""Near-duplicate documents by word shingles: bottom-k sketches find candidates, full sets confirm them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from railsight.llm.batches import read_table, small_batches, texts
from railsight.llm.components import connected_components
from railsight.session import work_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Values that a sketch retains, the smallest of a set's hashes.
RETAINED = 40
#: Retained values that stand together in one inverted list's key.
RUN = 3
#: Sets below this size are listed by single values; no set similar to one is above 5/4 of it.
SMALL_SET = 24
#: Two sketches with a lower estimate than this belong to sets that are not similar. Those of similar sets
#: share 89 % of their values or more, with a deviation of 5 %.
ESTIMATED_PERCENT = 60
#: Documents that are compared with one other at once.
CHUNK_DOCUMENTS = 512
BLOCK_DOCUMENTS = 2048
#: A longer document counts as several of this many shingles, so that blocks of long ones take no more memory.
DOCUMENT_SHINGLES = 1024
_KNOWN_BYTES = 48_000_000
_WORD_BYTES = 130  # of an entry beside the word's own
_SIGN = np.uint64(1 << 63)  # so that signed numbers have the order of the hashes
_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class WordHashes(dict):
    """Hashes of words; the known ones take a bounded number of bytes."""

    held = 0

    def __missing__(self, word: bytes) -> int:
        self.held += len(word) + _WORD_BYTES
        if self.held > _KNOWN_BYTES:
            self.clear()
            self.held = len(word) + _WORD_BYTES
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_MIX[1])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_MIX[2])
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """64-bit hashes of a text's shingles in order; of fewer words the whole sequence is one."""
    own = text.encode().lower().split()
    if not own:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
    count = max(1, len(own) - words + 1)
    total = np.zeros(count, np.uint64)
    for k in range(min(words, len(own))):
        total = _mixed(total * np.uint64(_MIX[0]) + values[k:k + count] + np.uint64(k + 1))
    return total


def shingle_set(text: str, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    return np.unique(shingles(text, words, hashes))


def sketches(df: DataFrame, words: int) -> DataFrame:
    """For each doc_id its set's size, two digests of the set, and the smallest values of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches, "text"):
            sets = [shingle_set(t, words, hashes) for t in texts(batch, "text")]
            digests = [(np.bitwise_xor.reduce(s), _mixed(s).sum(dtype=np.uint64)) for s in sets]
            one, two = np.array(digests, np.uint64).reshape(-1, 2).T.copy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(one.view(np.int64)),
                 pa.array(two.view(np.int64)), pa.array([(s[:RETAINED] ^ _SIGN).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "one", "two", "retained"])

    return df.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, one bigint, two bigint, retained array<bigint>")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that lead from each document to all that it could be similar to.

    ``sets`` has distinct sets. Inverted lists join documents that retain the
    same run of values, next to each other in order, and each member is linked
    with the first of its list. Of two sets with the similarity asked for, all
    but about one in a million pairs share such a run. Small sets are listed
    by as many of their smallest values as must hold a common one.
    """
    size = F.col("n_shingles")
    runs = F.when(size >= SMALL_SET, F.transform(
        F.sequence(F.lit(1), F.size("retained") - RUN + 1), lambda k: F.xxhash64(F.slice("retained", k, RUN))))
    prefix = size - F.ceil(size * SIMILAR_PERCENT / 100) + 1
    single = F.when(size * SIMILAR_PERCENT <= SMALL_SET * 100, F.slice("retained", F.lit(1), prefix.cast("int")))
    none = F.array().cast("array<bigint>")
    keys = F.concat(F.coalesce(runs, none), F.coalesce(single, none))
    listed = sets.select("doc_id", F.explode(keys).alias("key"))
    first = listed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (listed.join(first, "key").where("doc_id <> first")
            .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct())


def estimated_links(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between members of one cluster whose sketches may belong to similar sets.

    The estimate is the number of values that both sketches hold, beside the
    size of a sketch of their union. Members that share no more than a passage
    fall apart here, before any text is sent.
    """
    retained = sets.select(F.col("doc_id").alias("node"), "retained")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    members = (clusters.join(sizes, "component").withColumn("weight", F.lit(1).cast("bigint")).withColumn("n", F.lit(0).cast("bigint")).withColumn("main", F.lit(False)))
    return compared_links(members, retained, "retained", lambda value: np.array(value, np.int64).view(np.uint64), ESTIMATED_PERCENT, RETAINED)


def links_to_partner(df: DataFrame, links: DataFrame, words: int, percent: int) -> DataFrame:
    """One link of each document ``a``, if the full sets confirm it.

    Most near copies are linked here, with one copy of their text. That of a
    partner of many is sent along once for each chunk of them.
    """
    best = links.groupBy("a").agg(F.min("b").alias("b"))
    sizes = best.groupBy("b").agg(F.ceil(F.count("*") / CHUNK_DOCUMENTS).alias("chunks"))
    texts_of = df.select("doc_id", "text")
    members = (best.join(sizes, "b").withColumn("chunk", F.pmod(F.xxhash64("a"), "chunks"))
               .select("b", "chunk", F.col("a").alias("doc_id")))
    firsts = sizes.select("b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("chunk"), F.col("b").alias("doc_id"))
    dealt = members.unionByName(firsts).join(texts_of, "doc_id").repartition("b", "chunk").sortWithinPartitions("b", "chunk", F.col("doc_id") != F.col("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        first, own = None, np.empty(0, np.uint64)  # each group begins with its first document
        for batch in small_batches(batches, "text"):
            found = []
            for doc_id, b, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "b", "text"))):
                other = shingle_set(text or "", words, hashes)
                if doc_id == b:
                    first, own = b, other
                    continue
                common = len(np.intersect1d(own, other, assume_unique=True))
                if b == first and 100 * common >= percent * (len(own) + len(other) - common):
                    found.append((doc_id, b))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return dealt.mapInArrow(compare, "a bigint, b bigint")


def similar_pairs(sets: list[np.ndarray], percent: int, smallest: int | None = None) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that similarity connects; compared in exact numbers.

    Of sketches, which hold the ``smallest`` values of sets, only as many values of each union count.
    """
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    del values, counts
    own = shared[column]
    row = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[own]
    column = (np.cumsum(shared, dtype=np.int32) - 1)[column[own]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    del own, order
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 1024
    for start in range(0, int(shared.sum()), width):
        at, end = np.searchsorted(column, [start, start + width])
        used, line = np.unique(row[at:end], return_inverse=True)
        part = np.zeros((len(used), width), np.float32)
        part[line, column[at:end] - start] = 1
        if len(used) == len(sets):
            common += part @ part.T
        else:
            common[np.ix_(used, used)] += part @ part.T

    def linked(at: int) -> np.ndarray:
        both = common[at].astype(np.int64)
        union = sizes[at] + sizes - both
        return 100 * both >= percent * (np.minimum(union, smallest) if smallest else union)

    found, left = [], np.ones(len(sets), bool)
    for start in range(len(sets)):  # breadth first, so that each set is linked once
        if left[start]:
            left[start] = False
            queue = [start]
            while queue:
                at = queue.pop()
                new = np.flatnonzero(linked(at) & left)
                left[new] = False
                found += [(at, int(k)) for k in new]
                queue += new.tolist()
    return found


def unlinked_members(clusters: DataFrame, linked: DataFrame) -> DataFrame:
    """Members of clusters that ``linked`` leaves in several parts, and whether they are in the largest part (``main``).

    ``clusters`` has each node's ``weight``; ``members`` and ``n`` are the weights of the cluster and of that part.
    """
    parts = (clusters.join(linked.withColumnRenamed("component", "part"), "node", "left")
             .withColumn("part", F.coalesce("part", "node")))
    sizes = parts.groupBy("component", "part").agg(F.sum("weight").alias("n"))
    whole = sizes.groupBy("component").agg(F.sum("n").alias("members"), F.count("*").alias("parts"),
                                           F.max(F.struct("n", "part")).alias("largest")).where("parts > 1")
    return parts.join(whole, "component").select("node", "component", "weight", "members", "largest.n", (F.col("part") == F.col("largest.part")).alias("main"))


def compared_links(members: DataFrame, values: DataFrame, column: str, as_set: Callable[[object], np.ndarray], percent: int,
                   smallest: int | None = None) -> DataFrame:
    """Links (a, b) between members of one cluster whose sets are similar, enough to connect all that similarity connects.

    ``values`` has a ``node`` and the ``column`` that ``as_set`` reads a sorted
    set from; its size is the node's ``weight``. Small clusters share groups and
    are compared whole. In a large one the ``main`` part, of weight ``n``, is
    linked already, so just the rest is compared, block by block, with itself
    and with the main part.
    """
    half = BLOCK_DOCUMENTS // 2
    blocks_of = lambda n: F.ceil(n / half).cast("int")
    large = F.col("members") > BLOCK_DOCUMENTS
    members = (members.withColumn("rest", blocks_of(F.col("members") - F.col("n")))
               .withColumn("blocks", F.col("rest") + blocks_of(F.col("n")))
               .withColumn("block", F.when(F.col("main"), F.col("rest") + F.pmod(F.xxhash64("node"), F.col("blocks") - F.col("rest")))
                           .otherwise(F.pmod(F.xxhash64("node"), F.col("rest"))).cast("int")))
    bins = max(1, (members.agg(F.sum("weight")).first()[0] or 0) // half)
    # Blocks below ``rest`` meet every other block; those of the main part meet only these.
    others = F.when(~large, F.array(F.lit(0))).when(F.col("main"), F.sequence(F.lit(0), F.col("rest") - 1)).otherwise(
        F.sequence(F.lit(0), F.col("blocks") - 1))
    shared = F.struct(F.lit(-1).cast("bigint").alias("cluster"), F.pmod(F.xxhash64("component"), F.lit(bins)).cast("int").alias("i"),
                      F.lit(0).alias("j"))
    own = F.struct(F.col("component").alias("cluster"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    whole = F.struct(F.col("component").alias("cluster"), F.lit(0).alias("i"), F.lit(0).alias("j"))
    dealt = (members.withColumn("other", F.explode(others)).where(~large | (F.col("block") != F.col("other")))
             .withColumn("group", F.when(large, own).when(F.col("members") > half, whole).otherwise(shared)).join(values, "node").select("group.*", "component", "node", column))

    def compare(table: pa.Table) -> pa.Table:
        component, ids = table.column("component").to_numpy(), table.column("node").to_numpy()
        order = np.lexsort((ids, component))
        component, ids = component[order], ids[order]
        found: list[tuple[int, int]] = []
        bounds = [0, *(np.flatnonzero(component[1:] != component[:-1]) + 1), len(ids)]
        for start, end in zip(bounds, bounds[1:]):
            sets = [as_set(table.column(column)[k].as_py()) for k in order[start:end].tolist()]
            found += [(int(ids[start + b]), int(ids[start + a])) for a, b in similar_pairs(sets, percent, smallest)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy("cluster", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(df: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """For each doc_id: n_shingles, component_id and kept.

    Documents are linked if the sets of their shingles (``words`` words in a
    row, A-Z in lower case) have a Jaccard similarity of ``percent`` or more.
    ``component_id`` is the smallest doc_id that links lead to, and only that
    document is ``kept``. A null text or one without words has no links, and
    neither has a row without a doc_id, which is kept. Rows that share a doc_id
    hold the same text.
    """
    spark = df.sparkSession
    path = work_dir(spark, "sketches")
    sketches(df, words).write.parquet(path)
    every = spark.read.parquet(path)
    least = F.struct("doc_id", "n_shingles", "retained")
    (every.where("n_shingles > 0 and doc_id is not null").groupBy("one", "two").agg(F.min(least).alias("own"))
     .write.parquet(f"{path}-distinct"))
    equal = spark.read.parquet(f"{path}-distinct")
    distinct = equal.select("own.*")
    estimated_links(connected_components(candidate_links(distinct)), distinct).write.parquet(f"{path}-estimated")
    estimated = spark.read.parquet(f"{path}-estimated")
    clusters = connected_components(estimated)
    # All texts move once, to leave those that are compared.
    (df.select("doc_id", "text").join(clusters.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
     .write.parquet(f"{path}-texts"))
    df = spark.read.schema("doc_id bigint, text string").parquet(f"{path}-texts")
    links_to_partner(df, estimated, words, percent).write.parquet(f"{path}-confirmed")
    confirmed = spark.read.parquet(f"{path}-confirmed")
    weight = F.ceil(F.col("n_shingles") / DOCUMENT_SHINGLES)
    rest = unlinked_members(clusters.join(distinct.select(F.col("doc_id").alias("node"), weight.alias("weight")), "node"),
                            connected_components(confirmed))
    hashes = WordHashes()
    others = compared_links(rest, df.select(F.col("doc_id").alias("node"), "text"), "text",
                            lambda text: shingle_set(text or "", words, hashes), percent)
    found = connected_components(confirmed.unionByName(others))
    groups = (equal.select("one", "two", F.col("own.doc_id").alias("node")).join(found, "node", "left")
              .select("one", "two", F.coalesce("component", "node").alias("component")))
    own = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("doc_id"))
    return (every.select("doc_id", "n_shingles", "one", "two").join(groups, ["one", "two"], "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept")))


def document_groups(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words."""
    return near_duplicate_groups(read_table(spark, dataset_dir, "documents").select("doc_id", "text"), words=4)
