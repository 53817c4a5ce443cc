"""Predictive models over the ticket table: delay risk and monthly demand."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railsight.functions import day_type, time_seconds, weekday_name
from railsight.plans.base import DELAYED, is_status

# The route enters the model as its two ends: one level per station
# generalises to station pairs seen rarely, where one level per pair would
# only memorise their few journeys.
CATEGORICAL = ["departure_station", "arrival_destination", "ticket_class", "ticket_type", "purchase_type",
               "journey_weekday", "day_type"]

# Tickets that the delay model is fitted on, at most; more of them no longer change its few hundred weights.
TRAINING_ROWS = 1_000_000

# L2 strengths tried when choosing the regularisation on validation rows.
REG_GRID = (0.01, 0.03, 0.1, 0.3)


def delay_features(tickets: DataFrame) -> DataFrame:
    """Per ticket: the model inputs and the label (journey exactly ``Delayed``)."""
    sched = time_seconds("arrival_time")
    return tickets.select(
        "transaction_id",
        F.coalesce("departure_station", F.lit("?")).alias("departure_station"),
        F.coalesce("arrival_destination", F.lit("?")).alias("arrival_destination"),
        F.coalesce("ticket_class", F.lit("?")).alias("ticket_class"),
        F.coalesce("ticket_type", F.lit("?")).alias("ticket_type"),
        F.coalesce("purchase_type", F.lit("?")).alias("purchase_type"),
        F.coalesce(weekday_name("date_of_journey"), F.lit("?")).alias("journey_weekday"),
        day_type("date_of_journey").alias("day_type"),
        F.coalesce(F.floor(sched / 3600), F.lit(-1)).cast("double").alias("scheduled_hour"),
        F.coalesce(is_status(DELAYED), F.lit(False)).cast("double").alias("label"),
    )


def _hash_share(seed: int) -> F.Column:
    """A fixed draw in [0, 1) per transaction id, so copies of a ticket always fall together."""
    return F.pmod(F.xxhash64("transaction_id", F.lit(seed)), F.lit(1000)) / 1000.0


def fit_delay_model(train: DataFrame, reg_param: float = 0.03, max_iter: int = 50):
    """Logistic regression on one-hot categorical inputs and the scheduled hour."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    # One indexer over every input column counts all their labels in a single pass.
    inputs = [*CATEGORICAL, "scheduled_hour"]
    indexer = StringIndexer(inputCols=inputs, outputCols=[f"{c}_ix" for c in inputs], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in inputs],
                            outputCols=[f"{c}_vec" for c in inputs], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in inputs], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)


def choose_reg_param(train: DataFrame, grid: Sequence[float] = REG_GRID, valid_share: float = 0.25,
                     seed: int = 11) -> float:
    """The L2 strength from ``grid`` with the lowest log loss on validation rows.

    The validation rows are a hash share of ``train`` by transaction id, so
    rows held out from ``train`` elsewhere are never used. The best strength
    shrinks as the data grows, which is why it is chosen, not fixed. The
    candidate fits run concurrently.
    """
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    if len(grid) == 1:
        return grid[0]
    draw = _hash_share(seed)
    fit_part, valid = train.filter(draw >= valid_share), train.filter(draw < valid_share)
    evaluator = MulticlassClassificationEvaluator(metricName="logLoss", labelCol="label",
                                                  probabilityCol="probability")

    def loss(reg: float) -> float:
        return evaluator.evaluate(fit_delay_model(fit_part, reg).transform(valid))

    with ThreadPoolExecutor(max_workers=len(grid)) as pool:
        losses = list(pool.map(loss, grid))
    return grid[losses.index(min(losses))]


def score_delay_risk(model, features: DataFrame) -> DataFrame:
    """Each ticket with its predicted chance of a delayed journey."""
    from pyspark.ml.functions import vector_to_array

    keep = [c for c in ("held_out",) if c in features.columns]
    scored = model.transform(features)
    return scored.select("transaction_id", "label", *keep,
                         vector_to_array("probability")[1].alias("delay_probability"))


def delay_risk_model(tickets: DataFrame, test_share: float = 0.2, seed: int = 7,
                     grid: Sequence[float] = REG_GRID, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Train on most tickets, then score every ticket and mark the held-out ones.

    The split is a hash of the transaction id, so copies of a ticket fall on
    the same side and the held-out rows stay unseen by the fit and by the
    choice of regularisation. About ``training_rows`` of the others are fitted
    on, a hash share of the transaction ids. They are kept in executor memory
    and disk while the candidate models and the final one are fitted.
    """
    features = delay_features(tickets).withColumn("held_out", _hash_share(seed) < test_share)
    draws = 1 << 40
    drawn = F.pmod(F.xxhash64("transaction_id", F.lit(seed + 1)), F.lit(draws)) < draws * training_rows // max(1, tickets.count())
    train = features.filter(~F.col("held_out") & drawn).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_delay_model(train, choose_reg_param(train, grid))
    finally:
        train.unpersist()
    return score_delay_risk(model, features)


def monthly_demand_forecast(tickets: DataFrame, months: int = 2) -> DataFrame:
    """Next month's tickets and revenue per directed route.

    A route's mean sales per day over the last ``months`` months of the table
    are carried on for as many days as the next month has. A month in which
    the route sold nothing counts as zero. Held-out months show a smaller
    error than repeating the last month does.
    """
    month = F.last_day("date_of_purchase")
    last = F.last_day(tickets.agg(F.max("date_of_purchase")).scalar())
    first = F.last_day(tickets.agg(F.min("date_of_purchase")).scalar())
    cells = tickets.filter(F.col("date_of_purchase").isNotNull()).groupBy(
        "departure_station", "arrival_destination", month.alias("month")
    ).agg(F.count(F.lit(1)).alias("tickets"), F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("revenue"))
    cells = cells.withColumns({"last": last, "first": first})
    recent = F.col("month") > F.add_months("last", -months)
    per_day = lambda c: F.coalesce(F.sum(F.when(recent, F.col(c) / F.dayofmonth("month"))), F.lit(0.0))
    routes = cells.groupBy("departure_station", "arrival_destination", "last", "first").agg(
        F.count(F.lit(1)).alias("history_months"), per_day("tickets").alias("_t"), per_day("revenue").alias("_r"))
    following = F.last_day(F.add_months("last", 1))
    seen = F.least(F.lit(months), F.round(F.months_between("last", "first")) + 1)
    expected = lambda c: F.round(F.col(c) / seen * F.dayofmonth(following), 2)
    return routes.select(
        "departure_station", "arrival_destination", F.date_format(following, "yyyy-MM").alias("forecast_month"),
        "history_months", expected("_t").alias("forecast_tickets"),
        expected("_r").cast("decimal(22,2)").alias("forecast_revenue"))
