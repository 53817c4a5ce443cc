"""Every operator on nulls, repeated rows, empty tables and columns named like its own; all texts are made up."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from railsight.llm.language_model import score_documents
from railsight.llm.lines import remove_repeated_lines
from railsight.llm.near_duplicates import near_duplicate_groups
from railsight.llm.passages import remove_passages_from_text
from railsight.llm.quality import fit_quality_model, judge_quality, written_statistics

STORY = " ".join(f"word{k} follows{k * 7} another{k * 3}" for k in range(40))
OWN = "\n".join(f"Line {k} of a text that stands alone, number {k * 31}" for k in range(12))
ROWS = [(1, STORY), (2, STORY), (2, STORY), (3, OWN), (None, STORY), (None, None), (4, None), (5, ""), (6, " \n "), (7, "é" * 3000)]
NAMES = ("key", "component", "runs", "spans", "n_shingles", "anomaly", "row", "bin", "start", "kept")


@pytest.fixture
def docs(table):
    return table([(*row, *NAMES) for row in ROWS], "doc_id bigint, text string, " + ", ".join(f"`{n}` string" for n in NAMES))


def test_near_duplicates(docs):
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert found == {(1, 1, True), (2, 1, False), (None, None, True), *((k, k, True) for k in range(3, 8))}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_passages(docs):
    left = {(r.doc_id, r.text) for r in remove_passages_from_text(docs).collect()}
    assert left == {(1, ""), (2, ""), (3, OWN), (None, STORY), (None, None), (4, None), (5, ""), (6, " \n "), (7, "")}
    assert remove_passages_from_text(docs.limit(0)).count() == 0


def test_lines(docs):
    assert sorted(map(str, ((r.doc_id, r.text) for r in remove_repeated_lines(docs).collect()))) == sorted(map(str, ROWS))


def test_scores(docs):
    scores = score_documents(docs).collect()
    assert len(scores) == len(ROWS)
    assert len({round(r.base_score, 6) for r in scores if r.n_tokens == 121 and r.doc_id != 3}) == 1  # copies score alike
    assert score_documents(docs.limit(0)).count() == 0


def test_quality(table, docs):
    labels = table([(1, 1), (3, 0), (3, 0), (None, 1), (4, None)], "doc_id bigint, quality int")
    for rows in (docs, docs.limit(0)):
        statistics = written_statistics(rows)
        judged = judge_quality(statistics, fit_quality_model(statistics, labels)).collect()
        assert len(judged) == rows.count() and all(r.kept is not None for r in judged)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages(spark, table, docs, tmp_path):
    table([(1, 1), (3, 0)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, rows, str(tmp_path))
            assert name == "packing" or found.columns == docs.columns
            assert (found.count() > 0) == (rows is docs)
