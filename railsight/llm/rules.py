"""Statistics of whole texts that quality rules judge: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from railsight.llm.batches import UPPER, small_batches, texts

#: Words and symbols are told apart by these characters.
SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

STATISTICS = T.StructType([T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")])


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that the text holds twice or more."""
    windows = list(zip(*(words[k:] for k in range(WINDOW_WORDS))))
    seen: dict[tuple, int] = {}
    if len(set(windows)) == len(windows):
        return 0
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        first = seen.setdefault(window, at)
        if first != at:
            covered[first:first + WINDOW_WORDS] = covered[at:at + WINDOW_WORDS] = b"\1" * WINDOW_WORDS
    return sum(covered)


def text_statistics(text: str) -> tuple[int, ...]:
    """The values of STATISTICS for one text; all are 0 for the empty text."""
    words = text.encode().split()  # of bytes, split takes just the six characters of SPACES as white space
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    capitals = sum(map(text.count, UPPER))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), capitals)


def with_statistics(df: DataFrame, column: str = "text") -> DataFrame:
    """``df`` with its text's statistics; columns that have their names are replaced.

    A null text counts as the empty one.
    """
    names = [c for c in df.columns if c not in STATISTICS.names]
    kept = df.select(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, column):
            rows = [text_statistics(t) for t in texts(batch, column)]
            columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, *columns], [*names, *STATISTICS.names])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *STATISTICS.fields]))
