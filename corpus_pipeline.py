"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, dataset folder) and returns a DataFrame, which
``run`` writes as Parquet and reads again for the next one. A lost executor
therefore costs no more than the stage at work. Columns of the documents stay
as they are, but ``n_chars`` follows the text. Rows that share a doc_id hold the
same text, and stay or go together. A row without a doc_id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from railsight.llm.batches import read_table, ship_package, tokenizer_path
from railsight.llm.bpe import read_definition
from railsight.llm.lines import remove_repeated_lines
from railsight.llm.near_duplicates import near_duplicate_groups
from railsight.llm.packing import pack_documents
from railsight.llm.passages import remove_passages_from_text
from railsight.llm.quality import fit_quality_model, judge_quality, written_statistics
from railsight.session import work_dir


def _with_text_of(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    """``cleaned`` in the columns of ``docs``, with the length of its new texts."""
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the isolation forest."""
    statistics = written_statistics(docs)
    model = fit_quality_model(statistics, read_table(spark, dataset_dir, "labels"))
    return docs.join(judge_quality(statistics, model).where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """All documents, without lines that stand in an earlier place too, three or more in a row."""
    return _with_text_of(remove_repeated_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    ship_package(spark)
    return docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that occur twice."""
    ship_package(spark)
    return _with_text_of(remove_passages_from_text(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Every document's tokens in pieces, each with its place in a training sequence."""
    ship_package(spark)
    return pack_documents(docs, read_definition(tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder; the packed pieces are the result."""
    docs = read_table(spark, dataset_dir, "documents")
    path = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, dataset_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
