"""Whitened components against a full eigenvalue decomposition; vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from railsight.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def expected(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    own = np.unique(x, axis=0)
    sizes, components = np.linalg.eigh(np.cov(own.T, bias=True).reshape(x.shape[1], -1))
    return x, own, sizes[::-1], components[:, ::-1]


def check(rows, vectors, most):
    x, own, sizes, components = expected(vectors)
    count = min(most, int((sizes > 1e-9 * sizes.sum()).sum()))
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(found) == count * len(vectors)
    for k in range(count):
        mine = np.array([found[i, k + 1].whitened for i in range(len(vectors))])
        want = (x - own.mean(axis=0)) @ components[:, k] / np.sqrt(sizes[k])
        assert np.allclose(mine, want * np.sign(mine @ want), atol=1e-9)
        assert all(abs(found[i, k + 1].explained - sizes[k] / sizes.sum()) < 1e-9 for i in range(len(vectors)))
    apart = ((len(own) * x - own.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r.deviation == apart[r.vec_id] and r.n == len(own) and r.identity_error < 1e-9 for r in rows)


@pytest.mark.parametrize("dimension, rows, rank", [(3, 40, 3), (30, 200, 30), (40, 90, 2), (12, 5, 12)])
def test_components_match_a_full_decomposition(table, dimension, rows, rank):
    random = np.random.default_rng(dimension)
    vectors = (random.standard_normal((rows, rank)) @ (random.standard_normal((rank, dimension)) * 0.9 ** np.arange(dimension))).round(1)
    vectors = [*vectors.tolist(), *[vectors[0].tolist()] * 30]
    check(whiten(table([(k, v, "") for k, v in enumerate(vectors)], SCHEMA)).collect(), vectors, 4)


def test_equal_variances_and_odd_rows(table):
    corners = [[1.0 if k == j else 0.0 for k in range(6)] for j in range(6)]
    odd = [(None, corners[0], ""), (9, None, ""), (9, [], ""), (9, [1.0, None] + [0.0] * 4, ""), (9, [float("nan")] * 6, ""),
           (9, [float("inf")] * 6, ""), (9, [1.0, 2.0], "")]
    rows = whiten(table([*((k, v, "") for k, v in enumerate(corners)), *odd], SCHEMA)).collect()
    assert len(rows) == 7 * 4 and {r.vec_id for r in rows} == {*range(6), None}
    white = np.array([[r.whitened for r in sorted(rows, key=lambda r: r.component) if r.vec_id == k] for k in range(6)])
    assert np.allclose(white.T @ white / 6, np.eye(4))


def test_tables_without_variance(table):
    assert whiten(table([(1, [1.0, 2.0], "")] * 3, SCHEMA)).count() == 0
    assert whiten(table([(1, None, "")], SCHEMA)).count() == 0
