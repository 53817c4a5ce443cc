"""What makes tickets dearer: a log-linear model of the price, with every route held equal."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from railsight.functions import time_band, time_seconds
from railsight.session import checkpoint_root

ROUTE = ["departure_station", "arrival_destination"]
FACTORS = ["ticket_class", "ticket_type", "purchase_type", "journey_status", "time_of_day"]
#: Share of a normalised normal matrix's largest eigenvalue below which a direction counts as undetermined.
RANK_TOLERANCE = 1e-11


def _level(factor: str) -> Column:
    """One text for a factor and its value; a null value has no equals sign."""
    return F.coalesce(F.concat(F.lit(f"{factor}="), F.col(factor)), F.lit(factor))


def _moments(groups: DataFrame, levels: list[str]) -> np.ndarray:
    """Sum over groups of the outer product of (tickets per level, sum of y), divided by the group's tickets.

    Each task adds up its own matrix, whose size depends on the number of
    levels alone; Spark adds the tasks' matrices.
    """
    k = len(levels)

    def of_task(batches):
        names, total = pa.array(levels, pa.string()), np.zeros((k + 1, k + 1))
        for batch in batches:
            counts = batch.column("levels")
            flat = counts.flatten()
            rows = np.repeat(np.arange(batch.num_rows), counts.value_lengths().to_numpy())
            m = np.zeros((batch.num_rows, k + 1))
            m[rows, pc.index_in(flat.field("level"), value_set=names).to_numpy()] = flat.field("n").to_numpy()
            m[:, k] = batch.column("y").to_numpy()
            m /= np.sqrt(batch.column("n").to_numpy())[:, None]
            total += m.T @ m
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    found = np.zeros((k + 1, k + 1))
    for i, j, v in groups.mapInArrow(of_task, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        found[i, j] = v
    return found


def _differences(normal: np.ndarray, target: np.ndarray, counts: np.ndarray, pairs: list[tuple[int, int]]) -> list[float | None]:
    """Least-squares differences between pairs of terms; None where several values fit equally well."""
    scale = 1 / np.sqrt(counts)
    values, vectors = np.linalg.eigh(normal * np.outer(scale, scale))
    fixed = values > RANK_TOLERANCE * len(counts)
    terms = scale * (vectors[:, fixed] @ ((vectors[:, fixed].T @ (target * scale)) / values[fixed]))
    found = []
    for one, other in pairs:
        contrast = np.zeros(len(counts))
        contrast[one] += scale[one]
        contrast[other] -= scale[other]
        open_part = np.linalg.norm(vectors[:, ~fixed].T @ contrast)
        found.append(float(terms[one] - terms[other]) if open_part <= 1e-6 * np.linalg.norm(contrast) else None)
    return found


def fare_drivers(tickets: DataFrame) -> DataFrame:
    """How much dearer each value of a factor makes a ticket than the factor's most common value.

    The logarithm of the price is fitted by least squares as a route's term
    plus one term per factor. Routes are taken out by centring within each,
    so the equations to solve have one unknown per factor value, however many
    routes there are. A ratio is null where the tickets can't tell it.
    """
    spark = tickets.sparkSession
    checkpoint_root(spark)
    cells = (tickets.where("price > 0").withColumn("time_of_day", time_band(time_seconds("time_of_purchase")))
             .select("transaction_id", *ROUTE, *FACTORS, "price").distinct()
             .groupBy(*ROUTE, *FACTORS).agg(F.count("*").alias("n"), F.sum(F.ln("price")).alias("y")).checkpoint())
    alike = cells.groupBy(*FACTORS).agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    alike = alike.select(F.array(*(F.struct(_level(c).alias("level"), "n") for c in FACTORS)).alias("levels"), "n", "y")
    # One more level, null, stands for the route as a whole.
    levels_of = F.array(*(_level(c) for c in FACTORS), F.lit(None).cast("string"))
    by_level = (cells.select(*ROUTE, "n", "y", F.explode(levels_of).alias("level"))
                .groupBy(*ROUTE, "level").agg(F.sum("n").alias("n"), F.sum("y").alias("y")))
    whole = lambda c: F.max(F.when(F.col("level").isNull(), F.col(c))).alias(c)
    routes = by_level.groupBy(*ROUTE).agg(
        F.collect_list(F.when(F.col("level").isNotNull(), F.struct("level", "n"))).alias("levels"), whole("n"), whole("y")).drop(*ROUTE)

    occurring = {r["level"]: r["n"] for r in alike.select(F.explode("levels").alias("l")).groupBy("l.level").agg(F.sum("l.n").alias("n")).collect()}
    levels = sorted(occurring)
    rows, pairs = [], []
    for factor in FACTORS:
        values = {i: level[len(factor) + 1:] if level != factor else None
                  for i, level in enumerate(levels) if level.partition("=")[0] == factor}
        if values:
            base = min(values, key=lambda i: (-occurring[levels[i]], values[i] is None, values[i] or ""))
            rows += [(factor, value, occurring[levels[i]]) for i, value in values.items()]
            pairs += [(i, base) for i in values]
    if levels:
        within = _moments(alike, levels) - _moments(routes, levels)
        counts = np.array([occurring[level] for level in levels], dtype=float)
        found = _differences(within[:-1, :-1], within[:-1, -1], counts, pairs)
        rows = [(*row, None if d is None else math.exp(d)) for row, d in zip(rows, found)]
    return spark.createDataFrame(rows, "factor string, value string, ticket_count bigint, price_ratio double")
