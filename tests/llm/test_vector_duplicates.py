"""Vector links against all cosines in double precision."""

import numpy as np
import pytest

from ledgerlake.llm.vector_duplicates import linked, near_duplicate_vectors
from tests.llm.test_near_duplicates import lowest_reachable


def test_links_match_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    x = np.repeat(centres, 8, axis=0) + rng.normal(size=(320, 24)) * rng.choice([0.05, 0.3, 0.45], size=(320, 1))
    rows = [[float(v) for v in r] for r in x] + [[float(v) for v in x[3]]] * 30 + [[2 * float(v) for v in x[5]]]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [nan] + [1.0] * 23, [inf] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    vectors = [(5 * i - 100, v, 1) for i, v in enumerate(rows + odd)]
    got = near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, links int")).collect()
    assert len(got) == len(vectors)

    full = np.array(rows)
    unit = full / np.linalg.norm(full, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    ids = [v[0] for v in vectors]
    links = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near))] + [(ids[-2], ids[-1])]
    count = {i: int(n) for i, n in zip(ids, near.sum(1))} | {i: 0 for i in ids[len(rows):-2]} | {ids[-2]: 1, ids[-1]: 1}
    low = lowest_reachable(ids, links)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (count[i], low[i], low[i] == i) for i in ids}


def test_bound_never_loses_a_pair_near_the_threshold():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 16))
    across = rng.normal(size=x.shape)
    across -= (across * x).sum(1, keepdims=True) / (x * x).sum(1, keepdims=True) * x
    tilt = np.tan(np.arccos(0.9 + rng.uniform(-1e-6, 1e-6, size=(300, 1))))
    y = x + across * tilt * np.linalg.norm(x, axis=1, keepdims=True) / np.linalg.norm(across, axis=1, keepdims=True)
    want = np.einsum("ij,ij->i", x, y) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1) >= 0.9
    assert (np.diag(linked(x, y, 0.9)) == want).all()


@pytest.mark.parametrize("size", [4100, 8200])
def test_long_vectors_of_ones(size):
    """Products of such vectors exceed what single precision holds exactly."""
    rng = np.random.default_rng(size)
    x = rng.choice([-1.0, 1.0], size=(1, size)).repeat(60, axis=0)
    y = x.copy()
    for i, row in enumerate(y):
        row[rng.choice(size, size // 20 - 30 + i, replace=False)] *= -1
    norm = np.linalg.norm(x[0])
    want = x @ y.T / norm / norm >= 0.9
    assert want.any() and not want.all()
    sure = np.abs(x @ y.T / size - 0.9) > 1e-12
    assert (linked(x, y, 0.9) == want)[sure].all()


def test_single_precision_vectors(spark):
    rng = np.random.default_rng(9)
    rows = [[float(v) for v in r] for r in np.repeat(rng.normal(size=(20, 12)), 5, axis=0).astype(np.float32) + rng.normal(size=(100, 12)).astype(np.float32) / 3]
    single = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    double = single.selectExpr("vec_id", "CAST(embedding AS array<double>) AS embedding")
    assert sorted(near_duplicate_vectors(single).collect()) == sorted(near_duplicate_vectors(double).collect())


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
