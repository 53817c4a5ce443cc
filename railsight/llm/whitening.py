"""Whitened embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation over distributed rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from railsight.llm.batches import read_table, ship_package
from railsight.session import work_dir

#: Vectors that are multiplied with all rows in one pass.
BLOCK = 8
#: A singular triplet is found when its residual is this small beside the largest singular value.
RESIDUAL = 1e-14
#: Directions with less of the variance than this are rounding errors.
RANK = 1e-13
LEVELS = 256
_LARGEST = 9e18


@dataclass
class Whitening:
    """What whitens a vector x: (x - sums / rows) @ components / deviations."""

    rows: int
    sums: np.ndarray
    components: np.ndarray  # a column each
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.Array, dimension: int, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, dimension)


def _summed(fit: DataFrame, dimension: int, values, kind: str) -> np.ndarray:
    """The sum of ``values(x)``, an array of fixed size, over blocks x of all rows; added up by tasks, not in the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(values(_matrix(b.column(0), dimension)) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    found = fit.mapInArrow(run, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(found)])


def _products(fit: DataFrame, mean: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """With centred rows X and vectors V: the products X'(XV) and (XV)'(XV), in one pass over the rows."""
    dimension, width = vectors.shape

    def values(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        left = centred @ vectors
        return np.concatenate([(centred.T @ left).ravel(), (left.T @ left).ravel()])

    found = _summed(fit, dimension, values, "double")
    return found[:dimension * width].reshape(dimension, width), found[dimension * width:].reshape(width, width)


def _fresh(found: np.ndarray, known: np.ndarray, scale: float) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the orthonormal ``known`` vectors."""
    for _ in range(2):
        found = found - known @ (known.T @ found)
    basis, sizes, _ = np.linalg.svd(found, full_matrices=False)
    basis = basis[:, sizes > scale]
    return np.linalg.qr(basis - known @ (known.T @ basis))[0]


def leading_triplets(fit: DataFrame, mean: np.ndarray, most: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest singular values of the centred rows X, and their right vectors as columns.

    The recurrence goes forth with U = XV and back with V = X'U, for a block
    of vectors at a time, each made orthogonal to all before it. Left vectors
    are as long as the table, so they are kept as X times short coefficients:
    rows are only read, and a step costs one pass. X is then U B V' with a
    small block-bidiagonal B. At the latest the recurrence ends when V spans
    every dimension.
    """
    dimension = len(mean)
    random = np.random.default_rng(1)
    right = np.empty((dimension, 0))  # V
    left = np.empty((dimension, 0))  # the coefficients of U
    back = np.empty((dimension, 0))  # X'U
    block = max(block, most)
    new = np.linalg.qr(random.standard_normal((dimension, min(block, dimension))))[0]
    while True:
        right = np.hstack([right, new])
        forth = new - left @ (back.T @ new)
        product, square = _products(fit, mean, forth)
        sizes, turned = np.linalg.eigh(square)
        top = max(sizes.max(initial=0), np.linalg.norm(back, 2) ** 2 if back.size else 0)
        kept = sizes > RANK * top
        turned = turned[:, kept] / np.sqrt(sizes[kept])
        left, back = np.hstack([left, forth @ turned]), np.hstack([back, product @ turned])
        small, values, turned = np.linalg.svd(back.T @ right, full_matrices=False)
        rest = back - right @ (right.T @ back)
        errors = np.linalg.norm(rest @ small[:, :most], axis=0)
        room = dimension - right.shape[1]
        if not room or len(values) >= most and errors.max(initial=0) <= RESIDUAL * values[0]:
            return values[:most], right @ turned[:most].T
        new = _fresh(rest, right, RESIDUAL * top ** 0.5)[:, :room]
        if not new.size:  # nothing more can be reached from here
            new = _fresh(random.standard_normal((dimension, min(block, room))), right, 0)


def fit_whitening(fit: DataFrame, dimension: int, most: int) -> Whitening | None:
    """How to whiten on the components with the largest variance; ``fit`` has one column, arrays of whole numbers.

    Components without variance are left out. Without rows there is nothing to fit.
    """
    totals = _summed(fit, dimension, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if not len(totals):
        return None
    sums, rows = totals[:-1], int(totals[-1])
    mean = sums / rows
    trace = float(_summed(fit, dimension, lambda x: np.array([((x - mean) ** 2).sum()]), "double")[0])
    if trace <= 0:
        return Whitening(rows, sums, np.empty((dimension, 0)), np.empty(0), np.empty(0), 0.0)
    values, components = leading_triplets(fit, mean, min(most, dimension))
    kept = values ** 2 > RANK * trace
    components, variances = components[:, kept], values[kept] ** 2 / rows
    deviations = np.sqrt(variances)
    covariance = _products(fit, mean, components / deviations)[1] / rows
    return Whitening(rows, sums, components, deviations, variances * rows / trace,
                     float(np.abs(covariance - np.eye(len(variances))).max()))


def levels(vector: str) -> Column:
    """A vector's components as whole numbers, 256 to a unit; null for a vector with null or non-finite ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    own = F.col(vector).cast("array<double>")
    return F.when((F.size(own) > 0) & F.forall(own, finite), F.transform(own, lambda x: F.floor(x * LEVELS)))


def whiten(df: DataFrame, most: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row and each of the ``most`` leading components: the row's whitened value.

    The components are those of the distinct vectors, taken in steps of 1/256,
    so copies carry no weight. Columns: the key, ``component`` (from 1, the
    largest variance first), ``n`` distinct vectors, ``deviation`` (the squared
    distance from the mean, times n squared; null beyond the range of a long),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' measured covariance is
    from the identity). Rows whose vector is null, empty or holds null or
    non-finite components are left out, and so are those of another length
    than most; repeated rows and rows without a key are kept. Components
    without variance have no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    given = df.select(key, levels(vector).alias("__levels")).where("__levels is not null")
    lengths = given.groupBy(F.size("__levels").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    dimension = lengths["size"]
    given = given.where(F.size("__levels") == dimension)
    path = work_dir(spark, "whitening")
    given.select("__levels").distinct().write.parquet(path)
    model = fit_whitening(spark.read.parquet(path), dimension, most)
    count = len(model.deviations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), dimension)
            white = (x - model.sums / model.rows) @ model.components / model.deviations
            fits = ((x.astype(float) * model.rows - model.sums) ** 2).sum(axis=1) < _LARGEST
            apart = ((x * model.rows - model.sums) ** 2).sum(axis=1)
            rows = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, model.rows)),
                pa.array(np.repeat(apart, count), mask=np.repeat(~fits, count)),
                pa.array(white.ravel()),
                pa.array(np.tile(model.explained, rows)),
                pa.array(np.full(rows * count, model.identity_error)),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return given.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every embedding on the four whitened components with the largest variance."""
    return whiten(read_table(spark, dataset_dir, "embeddings"), most=4)
