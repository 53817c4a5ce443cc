"""Packing of tokenized documents into training sequences of balanced cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from railsight.llm.batches import read_table, small_batches, texts, tokenizer_path
from railsight.llm.bpe import library_encoder, read_definition

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_TOKENS = 4_000_000

_PIECES = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def attention_cost(length, capacity: int = SEQUENCE_TOKENS):
    """Relative cost to train on a piece: linear layers, plus attention within the piece."""
    return length + length * length / capacity


def plan_pieces(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill every sequence to the last token.

    Whole sequences are cut off long documents first. What is left of each,
    longest first, goes to the sequence of the lowest cost that has room for
    it, and is cut only where none has. The last tokens fill sequences whose
    lengths are powers of two, which need no padding.
    """
    sequence = 0
    rests = []
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            yield doc, start, capacity, sequence, 0
            sequence += 1
        if length % capacity:
            rests.append((length % capacity, doc))
    whole, rest = divmod(sum(n for n, _ in rests), capacity)
    size = np.array([capacity] * whole + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1], dtype=np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    for length, doc in sorted(rests, key=lambda x: (-x[0], x[1])):
        start = lengths[doc] - length
        while length:
            fits = room >= length
            at = int(np.where(fits if fits.any() else room == room.max(), cost, np.inf).argmin())
            taken = min(length, int(room[at]))
            yield doc, start, taken, sequence + at, int(size[at] - room[at])
            room[at] -= taken
            cost[at] += attention_cost(taken, capacity)
            start, length = start + taken, length - taken


def pack_documents(df: DataFrame, definition: str, column: str = "text", capacity: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """The pieces of every document's tokens, each with its place in a training sequence.

    A document's tokens are those of its whole text and ``end_token``; a null
    or empty text has only the latter. ``ids`` holds a piece's tokens as
    little-endian unsigned 32-bit numbers. ``capacity`` is a power of two.
    Columns of ``df`` other than the text are kept, unless a result column has
    their name.

    Each task packs its own documents, ``group_tokens`` at a time, so nothing
    is shuffled and a task's memory is bounded however many documents it has.
    """
    added = set(_PIECES.names)
    names = [c for c in df.columns if c not in added and c != column]
    kept = df.select(*names, column)
    end = end_token.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = library_encoder(definition)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[pa.RecordBatch] = []
        ids: list[bytes] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
            lengths = [len(x) // 4 for x in ids]
            pieces = list(plan_pieces(lengths, capacity))
            for at in range(0, len(pieces), 5000):
                doc, start, length, own, offset = map(np.array, zip(*pieces[at:at + 5000]))
                tokens = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)]
                columns = [pa.array(start), pa.array(length), pa.array(tokens, pa.binary()),
                           pa.array(np.array(lengths)[doc]), pa.array(own + sequence), pa.array(offset)]
                yield pa.RecordBatch.from_arrays([*table.take(pa.array(doc)).columns, *columns],
                                                 [*names, *_PIECES.names])
            sequence += max(p[3] for p in pieces) + 1

        for batch in small_batches(batches, column):
            rows.append(batch.select(names))
            new = [x + end for x in bpe.encode(texts(batch, column))]
            ids += new
            held += sum(map(len, new)) // 4
            if held >= group_tokens:
                yield from packed()
                rows, ids, held = [], [], 0
        if ids:
            yield from packed()

    return kept.mapInArrow(run, T.StructType([*kept.drop(column).schema.fields, *_PIECES.fields]))


def packed_sequences(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its tokens."""
    definition = read_definition(tokenizer_path("word_bpe_49k.json"))
    documents = read_table(spark, dataset_dir, "documents").select("doc_id", "text")
    return pack_documents(documents, definition).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
