"""Encoding, decoding and packing against the tokenizers library; texts are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from railsight.llm import bpe
from railsight.llm.batches import tokenizer_path
from railsight.llm.bpe import read_definition
from railsight.llm.packing import END_TOKEN, SEQUENCE_TOKENS, pack_documents
from railsight.llm.tokenize import decode_tokens, encode_text, token_digests

TEXTS = [None, "", " ", "Hello, world! It's 12345 o'clock.", "straße ÉCOLE école Σίσυφος ΣΑΣ", "日本語のテキスト and 한국어",
         "<|endoftext|> in a text<|startoftext|>", "a\x1cb c d\x00e", "🙂🙂 don't we'll I'VE", "x" * 3000,
         "many words here " * 2500, "same text", "same text", "ǅ İstanbul ﬁ"]


@pytest.fixture(scope="module")
def definition():
    return read_definition(tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_tokens_and_decoded_texts_equal_the_library(table, definition, library):
    df = table(list(enumerate(TEXTS)), "doc_id bigint, text string")
    rows = decode_tokens(encode_text(df, definition), definition).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.tokens == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(table, definition, library):
    df = table([(k, t, 5) for k, t in enumerate(TEXTS)], "doc_id bigint, text string, offset int")
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(df, definition).collect():
        documents[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.length * 4 == len(p.ids)
    for k, text in enumerate(TEXTS):
        tokens: list[int] = []
        for start, ids in sorted(documents[k]):
            assert start == len(tokens)
            tokens += ids
        assert tokens == [*library.encode(text or "", add_special_tokens=False).ids, END_TOKEN]
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= SEQUENCE_TOKENS and end & (end - 1) == 0  # a power of two needs no padding


def test_empty_tables(table, definition):
    empty = table([], "doc_id bigint, text string")
    assert encode_text(empty, definition).count() == 0
    assert pack_documents(empty, definition).count() == 0


def test_digests_match_the_library(spark, tmp_path):
    """The texts are made up; one holds a control character and a repeated row."""
    texts = ["Hello, World! It's 2024.", None, "", "Ünïcode ΑΣ\tx\x1cy", "Ünïcode ΑΣ\tx\x1cy", "token " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in token_digests(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(" ".join(map(str, ids))))
        assert row.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_texts_with_more_words_than_are_kept(definition, library, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_BYTES", 5000)
    own = bpe.TrieEncoder(definition)
    for part in range(3):
        text = " ".join(f"word{k * 7919 % 1000}, x{k}" for k in range(part * 300, part * 300 + 400))
        assert np.frombuffer(next(own.encode([text])), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
