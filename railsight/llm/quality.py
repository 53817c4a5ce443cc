"""Quality rules: fixed limits, then an isolation forest over the rules' statistics.

The forest finds texts whose statistics few others share. How anomalous a text
may be is calibrated on documents that people have labelled good or bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from railsight.llm.batches import even_sample, read_table
from railsight.llm.rules import with_statistics
from railsight.session import work_dir

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
TREES = 200
TREE_ROWS = 64
#: Share of the documents labelled good that calibration may reject.
MAX_GOOD_REJECTED = 0.01
SCORE_BINS = 1000
FEATURES = ("symbols", "capitals", "word_length")


def features() -> list:
    """The forest's inputs, as columns over the statistics."""
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    values = [F.col("n_symbols") / words, F.col("n_upper") / chars, F.col("word_chars") / words]
    return [v.alias(name) for v, name in zip(values, FEATURES)]


def usual_path(n) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary search tree of ``n`` rows."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, (n == 2) * 1.0)


@dataclass
class IsolationForest:
    """Random trees in flat arrays; a leaf splits on no feature (-1) and holds its path length."""

    feature: np.ndarray
    value: np.ndarray
    below: np.ndarray
    roots: np.ndarray
    depth: int
    usual: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        """Trees over random subsets of ``rows``, split at random values of random features."""
        random = np.random.default_rng(seed)
        size = min(tree_rows, len(rows))
        depth = int(np.ceil(np.log2(max(size, 2))))
        nodes: list[list] = []
        roots = []

        def grow(part: np.ndarray, level: int) -> int:
            at = len(nodes)
            nodes.append([-1, level + float(usual_path(len(part))), 0, 0])
            if level < depth and len(part) > 1:
                low, high = part.min(axis=0), part.max(axis=0)
                varied = np.flatnonzero(high > low)
                if len(varied):
                    own = random.choice(varied)
                    value = random.uniform(low[own], high[own])
                    left = part[:, own] <= value
                    nodes[at] = [own, value, grow(part[left], level + 1), grow(part[~left], level + 1)]
            return at

        for _ in range(trees):
            roots.append(grow(rows[random.choice(len(rows), size, replace=False)], 0))
        table = np.array(nodes, dtype=float)
        return cls(table[:, 0].astype(int), table[:, 1], table[:, 2:].astype(int), np.array(roots), depth,
                   max(float(usual_path(size)), 1.0))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter a row's mean path, the nearer to 1."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                own = self.feature[node]
                right = rows[every, own] > self.value[node]
                node = np.where(own < 0, node, self.below[node, right.astype(int)])
            total += self.value[node]
        return 2.0 ** (-total / len(self.roots) / self.usual)


@dataclass
class QualityModel:
    """A fitted forest, if there were rows to fit, and the score above which a text is rejected."""

    forest: IsolationForest | None
    threshold: float


def base_failed():
    """Whether a text has too few words, or too many in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def with_anomaly(df: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """``df``, which has the statistics, with each row's ``anomaly`` score; without a forest it is 0."""
    if forest is None:
        return df.withColumn("anomaly", F.lit(0.0))
    kept = df.drop("anomaly", *FEATURES)
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(forest.score(rows))],
                                             [*names, "anomaly"])

    schema = T.StructType([*kept.schema.fields, T.StructField("anomaly", T.DoubleType())])
    return kept.select("*", *features()).mapInArrow(run, schema)


def fit_quality_model(statistics: DataFrame, labels: DataFrame, trees: int = TREES,
                      max_good_rejected: float = MAX_GOOD_REJECTED) -> QualityModel:
    """A forest over documents that pass the fixed limits, and its calibrated threshold.

    Each tree needs no more than TREE_ROWS rows, so the forest is fitted on
    that many for each tree, taken evenly from all documents. The threshold is
    the lowest score that rejects at most ``max_good_rejected`` of the
    documents labelled good (``quality`` 1), over all labelled documents.
    Without documents labelled bad, or without documents, nothing is rejected.
    """
    passed = statistics.where(~base_failed())
    rows = np.array(even_sample(passed.select("doc_id", *features()), trees * TREE_ROWS, "doc_id")
                    .select(*FEATURES).collect(), dtype=float)
    if not len(rows):
        return QualityModel(None, 1.0)
    forest = IsolationForest.fit(rows, trees)
    labelled = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    counts = (with_anomaly(passed, forest).join(labelled, "doc_id")
              .groupBy(F.floor(F.col("anomaly") * SCORE_BINS).cast("int").alias("bin"), "quality").count().collect())
    good, bad = np.zeros(SCORE_BINS + 1), np.zeros(SCORE_BINS + 1)
    for bin_, quality, n in counts:
        (good if quality else bad)[bin_] += n
    if not bad.sum():
        return QualityModel(forest, 1.0)
    above = good[::-1].cumsum()[::-1]  # labelled good and at or above each score
    allowed = np.flatnonzero(above <= max_good_rejected * good.sum())
    return QualityModel(forest, float(allowed[0]) / SCORE_BINS if len(allowed) else 1.0)


def judge_quality(df: DataFrame, model: QualityModel) -> DataFrame:
    """``df``, which has the statistics, with ``base_failed``, ``anomaly`` and ``kept``."""
    return (with_anomaly(df, model.forest).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < model.threshold)))


def written_statistics(documents: DataFrame) -> DataFrame:
    """Statistics of all documents, written once for the several passes that a model needs."""
    spark = documents.sparkSession
    path = work_dir(spark, "text_statistics")
    with_statistics(documents.select("doc_id", "text")).drop("text").write.parquet(path)
    return spark.read.parquet(path)


def document_quality(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every document's statistics and whether it is good enough to train on."""
    statistics = written_statistics(read_table(spark, dataset_dir, "documents"))
    model = fit_quality_model(statistics, read_table(spark, dataset_dir, "labels"))
    return judge_quality(statistics, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
