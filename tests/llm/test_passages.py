"""Repeated passages against a search of all strings; texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from railsight.llm.passages import PASSAGE_BYTES, remove_passages_from_text, remove_repeated_passages
from railsight.llm.suffixes import sort_suffixes

DOCUMENTS = "doc_id bigint, text string, spans int, lang string"


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 9))) for _ in range(n))
    shared = words(80)
    own = [words(60) + shared + words(60), shared, words(40) + shared[50:], shared[:150] + words(50)]
    return [*own, own[0], own[0], None, "", "short", "short", "x" * 1000, words(30) * 3, words(2000) + shared, "ü" * 150, words(50)]


def repeated_bytes(texts: list[bytes]) -> list[list[bool]]:
    seen = Counter(t[k:k + PASSAGE_BYTES] for t in texts for k in range(len(t) - PASSAGE_BYTES + 1))
    found = []
    for t in texts:
        covered = [False] * len(t)
        for k in range(len(t) - PASSAGE_BYTES + 1):
            if seen[t[k:k + PASSAGE_BYTES]] > 1:
                covered[k:k + PASSAGE_BYTES] = [True] * PASSAGE_BYTES
        found.append(covered)
    return found


def test_removed_bytes_equal_a_search_of_all_strings(table):
    texts = made_texts()
    expected = repeated_bytes([(t or "").encode() for t in texts])
    df = table([(k, t, 1, "en") for k, t in enumerate(texts)], DOCUMENTS)
    rows = {r.doc_id: r for r in remove_repeated_passages(df).collect()}
    assert len(rows) == len(texts)
    for k, covered in enumerate(expected):
        data = (texts[k] or "").encode()
        assert bytes(rows[k].left) == bytes(b for b, c in zip(data, covered) if not c), k
        inside = [any(s.start <= at < s.end for s in rows[k].spans or []) for at in range(len(data))]
        assert inside == covered


def test_characters_stay_whole(table):
    texts = made_texts()
    left = {r.doc_id: r.text for r in remove_passages_from_text(
        table([(k, t, 1, "en") for k, t in enumerate(texts)], DOCUMENTS)).collect()}
    for k, covered in enumerate(repeated_bytes([(t or "").encode() for t in texts])):
        expected, at = "", 0
        for c in texts[k] or "":
            size = len(c.encode())
            expected += c if not all(covered[at:at + size]) else ""
            at += size
        assert left[k] == (None if texts[k] is None else expected)


def test_an_empty_table_has_no_passages(table):
    assert remove_repeated_passages(table([], DOCUMENTS)).count() == 0


def test_suffixes_are_in_order():
    rng = random.Random(3)
    text = ("".join(rng.choices("ab", k=300)) + "abab" * 60 + "".join(rng.choices("ab", k=300)) + "abab" * 60).encode()
    for depth in (8, 40, 100):
        starts = np.arange(len(text) - depth)
        order, same = sort_suffixes(text, starts, depth)
        own = [text[s:s + depth] for s in starts[order].tolist()]
        assert own == sorted(own)
        assert same.tolist() == [k > 0 and own[k] == own[k - 1] for k in range(len(own))]
