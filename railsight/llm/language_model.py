"""Likelihood of whole documents under a recurrent language model learned from the corpus.

Word counts cover the whole training part and grow with it. The network
predicts the most frequent words one by one, and the class of every other
word, which its last two bytes name; within a class words have the
probability of their counts. So every text, whatever its words, has a
probability, and all sum to one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from railsight.llm.batches import read_table, small_batches, texts
from railsight.llm.gru import RecurrentModel
from railsight.session import work_dir

#: The end of a document is a token too; no word is empty.
END = b""
CLASSES, CLASS_WORDS, TAIL_CLASSES = 16, 16, 32
#: Words that tasks hold the counts of; the counts of all others are joined.
HELD_WORDS = 500_000
#: Rounds of averaging; the network learns from every document in one of them.
ROUNDS = 2
BUFFER_TOKENS = 4_000_000
SMOOTHING = 0.1


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def word_counts(df: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in the texts of ``df``, and the end of a text (``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in small_batches(batches, "text"):
            for text in texts(batch, "text"):
                counts.update(split_words(text))
            counts[END] += batch.num_rows
            if len(counts) > HELD_WORDS:
                yield flushed()
                counts = Counter()
        yield flushed()

    return df.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The held words by falling count, and what is known of each; small enough for every task."""

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    suffixes: dict[bytes, int]
    tail_size: np.ndarray  # smoothed tokens in each tail class
    places: dict[bytes, int] = field(init=False)

    def __post_init__(self) -> None:
        self.places = {w: k for k, w in enumerate(self.words)}
        modelled = CLASSES * CLASS_WORDS
        last = TAIL_CLASSES - 1
        tail = np.array([self.suffixes.get(w[-2:], last) for w in self.words], dtype=np.int32)
        self.symbols = np.where(np.arange(len(self.words)) < modelled, np.arange(len(self.words)), modelled + tail)
        self.log_count = np.log10(self.counts + SMOOTHING)
        self.within_class = np.where(self.symbols < modelled, 0, self.log_count - np.log10(self.tail_size)[tail])

    def symbol_counts(self) -> np.ndarray:
        modelled = CLASSES * CLASS_WORDS
        counts = np.zeros(modelled + TAIL_CLASSES)
        counts[:min(modelled, len(self.counts))] = self.counts[:modelled]
        counts[modelled:] = self.tail_size
        return counts

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """A text's places among the held words (-1: not held), its symbols, and the words not held."""
        words = [*split_words(text), END]
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int32, len(words))
        symbols = self.symbols[places] if len(self.symbols) else np.zeros(len(words), np.int64)
        missing = np.flatnonzero(places < 0).tolist()
        others = [words[k] for k in missing]
        symbols[missing] = [CLASSES * CLASS_WORDS + self.suffixes.get(w[-2:], TAIL_CLASSES - 1) for w in others]
        return places, symbols, others


def read_vocabulary(counts: DataFrame, held: int = HELD_WORDS) -> Vocabulary:
    """Totals over all counted words, and at most ``held`` of the most frequent ones."""
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = sorted(counts.groupBy(level.alias("level")).agg(F.count("*"), F.sum("n")).collect(), reverse=True)
    total, distinct = sum(x[2] for x in levels), sum(x[1] for x in levels)
    least, words = 1 << 20, 0
    for at, n, _ in levels:
        words += n
        if words > held:
            break
        least = at
    table = counts.where(level >= least).toArrow()
    found = sorted(zip((-n for n in table.column("n").to_pylist()), table.column("word").to_pylist()),
                   key=lambda x: (x[1] != END, x))
    own = [w for _, w in found]
    modelled = own[:CLASSES * CLASS_WORDS]
    tail = counts.where(~F.col("word").isin([bytearray(w) for w in modelled])) if modelled else counts
    by_suffix = sorted(((n, bytes(s), v) for s, n, v in tail.groupBy(F.substring("word", -2, 2).alias("suffix"))
                        .agg(F.sum("n"), F.count("*")).collect()), reverse=True)
    suffixes = {s: k for k, (_, s, _) in enumerate(by_suffix[:TAIL_CLASSES - 1])}
    size = np.full(TAIL_CLASSES, SMOOTHING)  # one word not met before in each
    for n, suffix, v in by_suffix:
        size[suffixes.get(suffix, TAIL_CLASSES - 1)] += n + SMOOTHING * v
    return Vocabulary(own, np.array([-n for n, _ in found], dtype=float), total, distinct, suffixes, size)


def new_network(vocabulary: Vocabulary) -> RecurrentModel:
    return RecurrentModel(vocabulary.symbol_counts(), CLASSES, CLASS_WORDS)


def train_network(df: DataFrame, shared: Broadcast) -> np.ndarray:
    """Weights of the network after rounds of training in parallel.

    Each document belongs to one round. In a round each task trains a copy on
    its own texts; copies are averaged, weighted by their tokens.
    """
    network = new_network(shared.value)
    place = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    for turn in range(ROUNDS):
        start = network.flat()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = new_network(shared.value)
            own.load(start)
            seen, buffer = 0, []

            def learn() -> int:
                size = sum(map(len, buffer))
                if buffer:
                    own.train(buffer)
                    buffer.clear()
                return size

            for batch in small_batches(batches, "text"):
                buffer.extend(shared.value.read(t)[1].astype(np.int32) for t in texts(batch, "text"))
                if sum(map(len, buffer)) >= BUFFER_TOKENS // 4:
                    seen += learn()
            seen += learn()
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([own.flat()])], ["seen", "weights"])

        part = df.where(F.pmod(F.floor(place / 10), F.lit(ROUNDS)) == turn).select("text")
        trained = part.mapInArrow(run, "seen double, weights array<float>")
        rows = (trained.select("seen", F.posexplode("weights").alias("at", "w")).groupBy("at")
                .agg(F.sum(F.col("w") * F.col("seen")) / F.sum("seen")).collect())
        if rows:
            network.load(np.array([w for _, w in sorted(rows)], dtype=np.float32))
    return network.flat()


def score_texts(df: DataFrame, counts: DataFrame, shared: Broadcast, weights: np.ndarray) -> DataFrame:
    """For each doc_id: n_tokens, n_known, train_tokens, base_score and score, both log10 probabilities.

    ``base_score`` is that of independent words. ``counts`` has the counts of
    the words that ``shared``, the vocabulary, does not hold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Vocabulary = shared.value
        network = new_network(known)
        network.load(weights)
        all_tokens = np.log10(known.total + SMOOTHING * (known.distinct + 1))
        tail_size = np.log10(known.tail_size)
        rows: list[tuple] = []
        documents: list[np.ndarray] = []

        def scored() -> pa.RecordBatch:
            found = network.score(documents) / np.log(10)
            places, ids, lengths, knowns, base, score, others = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int64()), pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(knowns, pa.int64()), pa.array(base),
                 pa.array(found + np.array(score)), pa.array(others, pa.list_(pa.binary()))],
                ["row", "doc_id", "n_tokens", "n_held", "base", "network", "others"])

        held = 0
        row = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, "text"):
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
                places, symbols, others = known.read(text)
                places = places[places >= 0]
                base = known.log_count[places].sum() - len(symbols) * all_tokens
                score = known.within_class[places].sum()
                if others:
                    last = TAIL_CLASSES - 1
                    score -= tail_size[[known.suffixes.get(w[-2:], last) for w in others]].sum()
                row += 1
                rows.append((row, doc, len(symbols), len(places), base, score, others))
                documents.append(symbols.astype(np.int32))
                held += len(symbols)
            if held >= BUFFER_TOKENS:
                yield scored()
                rows, documents, held = [], [], 0
        if rows:
            yield scored()

    path = work_dir(df.sparkSession, "text_scores")
    df.select("doc_id", "text").mapInArrow(
        run, "row bigint, doc_id bigint, n_tokens bigint, n_held bigint, base double, network double, others array<binary>"
    ).write.parquet(path)
    scored = df.sparkSession.read.parquet(path)
    words = (scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
             .join(counts, "word", "left"))
    rest = words.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("n_joined"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("joined"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_held") + zero("n_joined")).alias("n_known"),
        F.lit(shared.value.total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("joined")).alias("base_score"), (F.col("network") + zero("joined")).alias("score"))


def held_out():
    """Whether a document is kept from training: one in ten, by its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0, F.lit(True))


def score_documents(df: DataFrame) -> DataFrame:
    """Learn from the documents that aren't held out, and score all of them.

    A null or empty text is just its end. A row without a doc_id is scored but
    not learned from, and counts as held out.
    """
    spark = df.sparkSession
    learned = df.where(~held_out())
    path = work_dir(spark, "word_counts")
    word_counts(learned).write.parquet(path)
    counts = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(read_vocabulary(counts))
    weights = train_network(learned, shared)
    return score_texts(df, counts, shared, weights).withColumn("held_out", held_out())


def document_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How likely every document is, by the network and by word counts alone."""
    documents = read_table(spark, dataset_dir, "documents").select("doc_id", "text")
    return score_documents(documents).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
