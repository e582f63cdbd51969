"""Whitened components against plain linear algebra over all rows."""

import math

import numpy as np
import pytest

from formscout.llm import whitening


def _grid(vector):
    return [math.floor(64 * c) + 1_000_000 for c in vector]


@pytest.mark.parametrize("hot_share, copies", [(1000, True), (3, True), (3, False)])
def test_components_are_those_of_all_rows(spark, monkeypatch, hot_share, copies):
    monkeypatch.setattr(whitening, "HOT_SHARE", hot_share)
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(60, 5)) * [3, 1, 2, 0.5, 1]).tolist()
    vectors += [vectors[0]] * 50 + [vectors[1]] * 3
    # Made up for the test: vectors that cannot be used, and a repeated id.
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(0, vectors[5], "x")]
    unusable = [(900, None, "x"), (901, [], "x"), (902, [None] * 5, "x"), (903, [float("nan")] * 5, "x"), (904, [float("inf")] * 5, "x")]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>, whitened string").repartition(4)
    found = whitening.whiten_vectors(table, copies, count=4).collect()
    fit = np.array([_grid(v) for _, v, _ in rows])
    fit = fit if copies else np.unique(fit, axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == len(rows)
    expected = {}
    for vec_id, vector, _ in rows:
        x = _grid(vector)
        far = sum((len(fit) * a - int(s)) ** 2 for a, s in zip(x, fit.sum(0)))
        expected.setdefault(vec_id, {})[far] = np.abs((x - fit.mean(0)) @ axes / np.sqrt(variances))[::-1][:4]
    for row in found:
        assert row["n"] == len(fit) and row["identity_error"] < 1e-9
        assert np.allclose(np.abs(row["whitened"]), expected[row["vec_id"]][row["deviation"]], atol=1e-7)
        assert np.allclose(row["explained"], (variances / variances.sum())[::-1][:4])
    signs = np.array([r["whitened"] for r in found])
    if copies:
        assert np.allclose(signs.T @ signs / len(signs), np.eye(4))


def test_flat_huge_and_short_vectors(spark):
    # Made up for the test: two lengths, a dimension that never varies, and entries beyond 64 bits.
    rows = [(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0]), (4, [1e300, -1e300, 0.0]), (5, [0.0, 0.0, 0.0])]
    found = {r["vec_id"]: r for r in whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert np.allclose(np.abs(found[1]["whitened"]), [1, 0]) and found[1]["explained"] == [1, 0] and found[1]["deviation"] == 64 ** 2
    assert found[3]["whitened"] == [0] and found[3]["deviation"] == 0 and found[3]["identity_error"] == 0
    assert found[4]["deviation"] is None and np.isfinite(found[4]["whitened"]).all()


def test_no_vectors_no_components(spark):
    assert whitening.whiten_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
