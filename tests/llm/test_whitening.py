"""Whitened embeddings against a full eigendecomposition.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from abodeflow.llm.whitening import learn_whitener, strongest_directions, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, component string"  # the last name clashes


def made_up_vectors(n: int, size: int, seed: int = 3) -> np.ndarray:
    draw = np.random.default_rng(seed)
    scales = np.linspace(1, 0.2, size)
    return ((draw.standard_normal((n, size)) * scales) @ np.linalg.qr(draw.standard_normal((size, size)))[0] + 5).astype("f4")


def test_whitening_equals_eigendecomposition(spark):
    vectors = made_up_vectors(400, 40)
    rows = [(k, v.tolist(), k % 3, "x") for k, v in enumerate(vectors)]
    odd = [(900, None, 1, None), (901, [], 1, None), (902, [None] + [1.0] * 39, 1, None), (903, [float("nan")] + [1.0] * 39, 1, None),
           (904, [float("-inf")] * 40, 1, None), (None, vectors[5].tolist(), None, None), rows[7], rows[7]]
    got = whiten_embeddings(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(5), components=6).collect()

    x = np.floor(1024 * np.vstack([vectors, vectors[[5, 7, 7]]]).astype(float)).astype(int) + 100000
    ids = [*range(400), None, 7, 7]
    n = len(x)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    white = (x - x.mean(axis=0)) @ directions[:, :6] / np.sqrt(values[:6])
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)

    assert sorted((str(r.vec_id), r.component) for r in got) == sorted((str(i), c) for i in ids for c in range(1, 7))
    at = {i: k for k, i in enumerate(ids)}
    assert all(r.n == n and r.deviation == deviation[at[r.vec_id]] for r in got)
    assert {round(r.explained, 9) for r in got} == {round(float(v / values.sum()), 9) for v in values[:6]}
    assert max(r.identity_error for r in got) < 1e-9
    for c in range(6):
        mine = np.array([(r.whitened, white[at[r.vec_id], c]) for r in got if r.component == c + 1])
        sign = np.sign(mine[:, 0] @ mine[:, 1])
        assert np.abs(mine[:, 0] * sign - mine[:, 1]).max() < 1e-8


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    rows = [(k, v, 0, "x") for k, v in enumerate(vectors)]
    assert whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_vectors_in_a_plane_have_two_components(spark):
    plane = np.random.default_rng(1).standard_normal((60, 2)) @ np.random.default_rng(2).standard_normal((2, 12))
    found = learn_whitener(spark.createDataFrame([(v.tolist(),) for v in plane], "v array<double>"))
    assert (found.n, found.directions.shape) == (60, (12, 2))


def test_filter_separates_a_close_spectrum():
    """A spectrum so wide that the block of candidates can't hold it all at once."""
    draw = np.random.default_rng(4)
    values = np.sort(np.concatenate([[3.0, 2.0, 2.0, 1.02], np.linspace(0.3, 1, 196)]))[::-1]
    basis = np.linalg.qr(draw.standard_normal((200, 200)))[0]
    matrix = basis * values @ basis.T
    passes = []

    def multiply(block):
        passes.append(1)
        return matrix @ block

    found, directions = strongest_directions(multiply, 200, 4)
    assert np.allclose(found, values[:4], rtol=1e-12)
    assert np.abs(directions.T @ directions - np.eye(4)).max() < 1e-12
    assert np.abs(matrix @ directions - directions * found).max() < 1e-11
    assert len(passes) < 100
