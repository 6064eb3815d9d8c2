"""Whitened embeddings against eigenvectors of an exactly summed covariance matrix."""

from fractions import Fraction

import numpy as np
import pytest

from ledgerlake.llm.whitening import embedding_whitening


def run(spark, tmp_path, vectors):
    rows = [(i, v, 5, 2, "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n int, x string").repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    return embedding_whitening(spark, str(tmp_path)).collect()


def usable(v):
    return v is not None and len(v) > 0 and all(e is not None and np.isfinite(e) for e in v)


def check(got, vectors, components):
    x = {i: tuple(int(np.floor(64 * float(np.float32(e)))) + 1_000_000 for e in v) for i, v in enumerate(vectors) if usable(v)}
    fit = sorted(set(x.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    assert len(got) == len(x) * components and {r.n for r in got} == {n}
    for r in got:
        assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
    # n times the sums of products less the products of sums is exact in whole numbers.
    whole = np.array(fit, dtype=object)
    cov = np.array([[float(Fraction(int(v), n * n)) for v in row] for row in n * (whole.T @ whole) - np.outer(sums, sums)])
    values, axes = np.linalg.eigh(cov)
    centred = {i: np.array([float(Fraction(n * a - s, n)) for a, s in zip(v, sums)]) for i, v in x.items()}
    assert {r.identity_error for r in got} == {max(r.identity_error for r in got)} and got[0].identity_error < 1e-8
    for k in range(1, components + 1):
        own = {r.vec_id: r for r in got if r.component == k}
        want = {i: c @ axes[:, -k] / np.sqrt(values[-k]) for i, c in centred.items()}
        most = max(want, key=lambda i: abs(want[i]))
        sign = np.sign(want[most] * own[most].whitened)
        assert all(abs(sign * own[i].whitened - want[i]) < 1e-7 for i in want)
        assert abs(own[most].explained / (values[-k] / np.trace(cov)) - 1) < 1e-8


def spread_vectors(n, size, seed=5):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, size)) * (8.0 / 1.3 ** np.arange(size))).astype(np.float32) @ np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.float32)


def test_matches_eigenvectors_and_counts_copies_once(spark, tmp_path):
    vectors = [[float(e) for e in v] for v in spread_vectors(400, 20)]
    vectors += [vectors[3]] * 50 + [None, [], [float("nan")] * 20, [float("inf")] + [0.0] * 19, [None] + [0.0] * 19]
    check(run(spark, tmp_path, vectors), vectors, 16)


def test_dependent_and_constant_dimensions(spark, tmp_path):
    vectors = [[float(e) for e in (*v, 0.25, v[0], *v[:2])] for v in spread_vectors(300, 5)]
    check(run(spark, tmp_path, vectors), vectors, 5)


def test_very_different_scales(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = [[float(np.float32(a)), float(b)] for a, b in zip(rng.normal(size=500) * 1e4, rng.integers(0, 2, 500) / 64)]
    check(run(spark, tmp_path, vectors), vectors, 2)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, tmp_path, vectors):
    assert run(spark, tmp_path, vectors) == []
