"""URL filtering: host and path rules first, then boosted trees over lexical features.

Only Spark's own expressions and its tree learner run here.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from railsight.llm.batches import LOWER, UPPER, even_sample, read_table

#: (host and path prefix, verdict); a rule fits its host and all subdomains, and the longest that fits wins.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
#: Labelled URLs that a model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Stands for the statistics of a domain suffix without labelled urls.
UNKNOWN = -1.0
#: Weighted share of blocked urls among similar ones from which the trees block a url.
BLOCK_FROM = 0.6
FEATURES = ("length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens",
            "has_file_suffix", "suffix_share", "suffix_blocked")


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; null if there is none."""
    start = F.instr(url, "://")
    return F.when(start > 0, F.substr(url, start + 3))


def url_host(url: Column) -> Column:
    """The host in lower case, up to the path, query or fragment; empty for a null url or one without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"\A([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, from its first slash to the query or fragment; empty where the host is missing."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(df: DataFrame, rules=RULES) -> DataFrame:
    """``df`` with the longest rule that fits its host and path, and that rule's verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):  # later ones override
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return df.withColumn("rule", rule).withColumn("rule_verdict", verdict)


def with_lexical_features(df: DataFrame, column: str = "url") -> DataFrame:
    """``df``, which has host and path, with features of the url's text, and its domain ``suffix``."""
    url = F.coalesce(F.col(column), F.lit(""))
    length = F.length(url)
    suffix = F.substring_index("host", ".", -1)
    # Letters of the suffix would tell the trees which rule named a url.
    rest = F.replace(url, F.concat(F.lit("."), suffix), F.lit(""))
    share = lambda c: (F.length(rest) - F.length(F.replace(rest, c, F.lit("")))) / F.length(rest)
    entropy = F.aggregate(F.array_distinct(F.split(rest, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return df.withColumns({
        "length": length.cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
        "labels": F.size(F.split("host", r"\.")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": entropy,
        "parameters": F.size(F.filter(F.split(query, "&"), lambda x: x != "")).cast("double"),
        "hyphens": (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
        "has_file_suffix": F.col("path").rlike(r"\.[A-Za-z0-9]{1,5}$").cast("double"),
        "suffix": suffix})


def suffix_statistics(df: DataFrame) -> DataFrame:
    """Per domain suffix with labelled urls, its share of all urls and the smoothed share of labelled ones that are blocked."""
    counts = df.groupBy("suffix").agg(F.count("*").alias("n"), F.count("rule_verdict").alias("labelled"),
                                      F.count_if(F.col("rule_verdict") == "block").alias("blocked"))
    total = df.agg(F.count("*").alias("total"))
    return counts.where("labelled > 0").join(F.broadcast(total)).select(
        "suffix", (F.col("n") / F.col("total")).alias("suffix_share"),
        ((F.col("blocked") + 1) / (F.col("labelled") + 2)).alias("suffix_blocked"))


def fit_url_model(df: DataFrame, rows: int = TRAINING_ROWS, rounds: int = 20, depth: int = 4) -> GBTClassificationModel | None:
    """Boosted trees over urls with a verdict, or None unless both verdicts occur.

    ``df`` has the features and ``rule_verdict``. At most ``rows`` labelled
    urls are taken, evenly over their hashes. Each is learned from twice, with
    the statistics of its domain suffix and without, so that the trees can
    judge suffixes that no rule names. Both verdicts weigh the same in all.
    """
    labelled = (even_sample(df.where("rule_verdict is not null"), rows, "url")
                .select(*FEATURES, (F.col("rule_verdict") == "block").cast("double").alias("blocked")))
    unnamed = labelled.withColumns({c: F.lit(UNKNOWN) for c in ("suffix_share", "suffix_blocked")})
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled.unionByName(unnamed))
    vectors = vectors.select("features", "blocked").coalesce(1).cache()
    try:
        counts = {r["blocked"]: r["count"] for r in vectors.groupBy("blocked").count().collect()}
        if len(counts) < 2:
            return None
        weight = F.when(F.col("blocked") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0]) * (sum(counts.values()) / 2)
        return GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=rounds, maxDepth=depth, seed=7).fit(
            vectors.withColumn("weight", weight))
    finally:
        vectors.unpersist()


def judge_urls(df: DataFrame, rules=RULES, rows: int = TRAINING_ROWS) -> DataFrame:
    """Every url's host, path, ``rule`` and ``verdict`` (allow or block), with the model's ``block_score``.

    Urls that a rule covers take its verdict and are what the model learns
    from; the model judges the others, null and malformed ones included, and
    blocks those with a ``block_score`` above ``BLOCK_FROM``. If rules give fewer than two verdicts, the others are allowed. Columns of
    ``df`` other than these and the features are kept.
    """
    made = {*FEATURES, "host", "path", "rule", "verdict", "rule_verdict", "suffix", "features", "block_score",
            "rawPrediction", "probability", "prediction"}
    names = [c for c in df.columns if c not in made]
    features = with_lexical_features(with_rule(
        df.select(*names, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), rules))
    features = features.join(suffix_statistics(features), "suffix", "left").fillna(UNKNOWN, ["suffix_share", "suffix_blocked"])
    model = fit_url_model(features, rows)
    if model is None:
        judged = features.withColumn("block_score", F.lit(0.0))
    else:
        judged = (model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features))
                  .withColumn("block_score", vector_to_array("probability")[1]))
    learned = F.when(F.col("block_score") > BLOCK_FROM, "block").otherwise("allow")
    return judged.select(*names, "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"), "block_score")


def url_verdicts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Which crawled pages may be used, judged by their urls."""
    return judge_urls(read_table(spark, dataset_dir, "pages").select("page_id", "url")).drop("url")
