"""Quality rules, document likelihood and nearest neighbours; texts and vectors are made up."""

from __future__ import annotations

import random

import numpy as np
from railsight.llm.gru import RecurrentModel
from railsight.llm.language_model import held_out, new_network, read_vocabulary, score_documents, train_network, word_counts
from railsight.llm.quality import fit_quality_model, judge_quality
from railsight.llm.rules import text_statistics, with_statistics


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "stone", "a", "the", "of", "walks", "green", "house", "under", "seven", "Old"])
                    + str(rng.randrange(30)) for _ in range(n))


def test_statistics_of_odd_texts():
    #                            words, their characters, symbols, repeated lines, repeated words, capitals
    assert text_statistics("") == (0, 0, 0, 0, 0, 0)
    assert text_statistics("Ab é#\n\nAb é#\r\n x y") == (5, 11, 2, 0, 0, 2)
    assert text_statistics("l m\nl m\n \n \nl m") == (6, 6, 0, 2, 0, 0)
    assert text_statistics("a b c d e f a b c d e") == (11, 11, 0, 0, 10, 0)


def test_the_forest_rejects_documents_unlike_the_others(table):
    rng = random.Random(9)
    good = [sentence(rng, rng.randrange(30, 90)) for _ in range(400)]
    junk = [" ".join("#$%" * 5 + w.upper() for w in sentence(rng, 40).split()) for _ in range(12)]
    texts = [*good, *junk, None, "", "few words", "one two three four five six " * 9]
    df = table([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    labels = table([(k, int(k < 400)) for k in range(0, 412, 2)] + [(0, 1), (None, 0), (5, None)], "doc_id bigint, quality int")
    statistics = with_statistics(df)
    kept = {r.doc_id: r.kept for r in judge_quality(statistics, fit_quality_model(statistics, labels)).collect()}
    assert len(kept) == len(texts)
    assert sum(kept[k] for k in range(400)) >= 390
    assert not any(kept[k] for k in range(400, len(texts)))
    nothing = statistics.limit(0)
    assert judge_quality(nothing, fit_quality_model(nothing, labels)).count() == 0


def walk(rng: random.Random, steps: int) -> list[int]:
    """States of a made-up chain, in which each one is followed by one of two others."""
    at, found = rng.randrange(10), []
    for _ in range(steps):
        found.append(at)
        at = (3 * at + rng.choice([1, 2])) % 10
    return found


def test_documents_have_better_scores_than_by_word_counts(table):
    rng = random.Random(1)
    texts = [" ".join(f"w{k}" for k in walk(rng, 40)) for _ in range(1500)] + [None, "", "unseen words only"]
    rows = {r.doc_id: r for r in score_documents(table(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert len(rows) == len(texts)
    assert rows[1500].n_tokens == rows[1501].n_tokens == 1 and rows[1500].score == rows[1501].score < 0
    held = [r for r in rows.values() if r.held_out and r.doc_id < 1500]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows.values())


def test_the_network_learns_from_every_document_that_is_not_held_out(spark, table):
    rng = random.Random(4)
    df = table([(k, sentence(rng, 30)) for k in range(12)], "doc_id bigint, text string").where(~held_out()).cache()
    shared = spark.sparkContext.broadcast(read_vocabulary(word_counts(df)))
    start = new_network(shared.value).flat()
    for doc in [r.doc_id for r in df.collect()][:6]:
        assert np.abs(train_network(df.where(f"doc_id = {doc}"), shared) - start).max() > 0


def test_the_network_learns_what_follows():
    rng = random.Random(6)
    texts = [np.array([1 + k for k in walk(rng, 60)] + [0]) for _ in range(700)]
    model = RecurrentModel(np.bincount(np.concatenate(texts), minlength=16).astype(float), classes=3, size=4)
    before = model.score(texts[600:]).sum()
    for _ in range(6):
        model.train(texts[:600])
    assert model.score(texts[600:]).sum() > 0.6 * before  # of ten states just two can follow


def test_probabilities_of_the_next_symbol_sum_to_one():
    model = RecurrentModel(np.arange(1.0, 17), classes=3, size=4)
    before = [5, 2, 13]
    whole = [np.array([*before, s]) for s in range(16)]
    shares = np.exp(model.score(whole) - model.score([np.array(before)])[0])
    assert abs(shares.sum() - 1) < 1e-4
