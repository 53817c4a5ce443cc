"""Token ids of text columns, and texts of token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from railsight.llm.batches import read_table, small_batches, texts, tokenizer_path
from railsight.llm.bpe import read_definition, token_spellings, trie_encoder

DECODED_ROWS = 500


def encoded_batches(batches: Iterator[pa.RecordBatch], definition: str, column: str, into: str) -> Iterator[pa.RecordBatch]:
    bpe = trie_encoder(definition)
    for batch in small_batches(batches, column):
        ids = list(bpe.encode(texts(batch, column)))
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        tokens = pa.ListArray.from_arrays(pa.array(ends), values)
        yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, into])


def decoded_batches(batches: Iterator[pa.RecordBatch], definition: str, column: str, into: str) -> Iterator[pa.RecordBatch]:
    own = token_spellings(definition)
    spelled = pa.array([own.get(k) for k in range(max(own) + 1)], pa.string())
    for batch in batches:
        for start in range(0, batch.num_rows, DECODED_ROWS):
            part = batch.slice(start, DECODED_ROWS)
            ids = part.column(column)
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            ends = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
            decoded = pc.binary_join(pa.ListArray.from_arrays(ends, spelled.take(ids.flatten())), " ")
            yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, into])


def encode_text(df: DataFrame, definition: str, column: str = "text", into: str = "tokens") -> DataFrame:
    """``df`` with the token ids of a text column, as the tokenizer in ``definition`` gives them.

    Null and empty texts have no tokens. Texts are encoded whole; added tokens
    spelled out in a text count as those tokens. Every other column is kept,
    repeated rows too; a column already named ``into`` is replaced.
    """
    kept = df.drop(into)
    return kept.mapInArrow(lambda batches: encoded_batches(batches, definition, column, into),
                           T.StructType([*kept.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode_tokens(df: DataFrame, definition: str, column: str = "tokens", into: str = "decoded") -> DataFrame:
    """``df`` with the text of a column of token ids: the tokens' own spellings, joined by one space.

    Null and empty lists give the empty text.
    """
    kept = df.drop(into)
    return kept.mapInArrow(lambda batches: decoded_batches(batches, definition, column, into),
                           T.StructType([*kept.schema.fields, T.StructField(into, T.StringType())]))


def token_digests(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare tokenizers by."""
    definition = read_definition(tokenizer_path("word_bpe_49k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Both ways in one process, so that a task holds one copy of the vocabulary."""
        encoded = (b.select(["doc_id", "tokens"]) for b in encoded_batches(batches, definition, "text", "tokens"))
        yield from decoded_batches(encoded, definition, "tokens", "decoded")

    return (read_table(spark, dataset_dir, "documents").select("doc_id", "text")
            .mapInArrow(run, "doc_id bigint, tokens array<int>, decoded string").select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))
