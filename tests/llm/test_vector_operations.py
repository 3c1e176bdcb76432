"""Inner-product search and whitening against direct computation, on vectors made up for the tests."""

import numpy as np

from provisio.llm import top_products as search
from provisio.llm.whitening import whitened_vectors

ROWS = "vec_id long, embedding array<double>, score string, white string"
ODD = [None, [float("nan")] * 6, [None] * 6, [float("inf")] * 6]


def made_up_vectors(spark, vectors):
    rows = [(i, [float(x) for x in vector], "own", "own") for i, vector in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1000 + i, vector, None, None) for i, vector in enumerate(ODD)], ROWS)


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD", 100)
    monkeypatch.setattr(search, "QUERIES", 20)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 6))
    vectors[200:400] = vectors[0]  # a large group of equal vectors
    vectors[5] = 0
    rows = made_up_vectors(spark, vectors)
    whole = np.floor(1024 * vectors)
    wanted = []
    for query in range(0, 600, 10):
        scores = whole @ whole[query]
        scores[query] = -np.inf
        wanted += [(query, rank + 1, at, int(scores[at])) for rank, at in enumerate(np.lexsort((np.arange(600), -scores))[:7].tolist())]
    ask = rows["vec_id"] % 10 == 0
    assert sorted(map(tuple, search.top_products(rows, ask, k=7).collect())) == wanted
    assert search.top_products(rows.limit(0), ask).count() == 0
    few = search.top_products(rows.where("vec_id < 3 or vec_id >= 1000"), ask).collect()
    assert [r["rank"] for r in few] == [1, 2]


def test_large_components_keep_exact_scores(spark):
    rows = spark.createDataFrame([(0, [3e6, 1.0]), (1, [1e6, 5.0]), (None, [1e6, 6.0]), (0, [-1e6])], "vec_id long, embedding array<double>")
    got = search.top_products(rows, rows["vec_id"] == 0).where("rank = 1").collect()
    best, worst = 3 * 1024**2 * 10**12 + 6 * 1024**2, -(1024**2) * 10**12
    assert {r["vec_id"]: r["score"] for r in got} == {None: best, 1: worst}


def test_whitened_vectors_match_direct_computation(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((500, 50)) * np.linspace(3, 1, 50)
    vectors = np.concatenate([vectors, vectors[:1], np.repeat(vectors[1:2], 100, axis=0)])
    whole = np.floor(256 * vectors).astype(np.int64)
    distinct = np.unique(whole, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / count
    variances, directions = np.linalg.eigh(centred.T @ centred / count)
    coordinates = (whole - sums / count) @ directions[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    rows = whitened_vectors(made_up_vectors(spark, vectors)).sort("vec_id", "component").collect()
    assert len(rows) == 4 * len(vectors)
    got = np.array([r["whitened"] for r in rows]).reshape(-1, 4)
    assert np.abs(got * np.sign((got * coordinates).sum(axis=0)) - coordinates).max() < 1e-9
    assert [r["deviation"] for r in rows[::4]] == ((count * whole - sums) ** 2).sum(axis=1).tolist()
    assert all(r["n"] == count and r["identity_error"] < 1e-9 for r in rows)
    assert np.allclose([r["explained"] for r in rows[:4]], variances[:-5:-1] / variances.sum(), rtol=1e-9)


def test_whitening_of_vectors_without_spread(spark):
    same = whitened_vectors(made_up_vectors(spark, np.ones((3, 2)))).collect()
    assert len(same) == 6 and all(r["whitened"] is None and r["deviation"] == 0 and r["n"] == 1 for r in same)
    assert whitened_vectors(made_up_vectors(spark, np.ones((3, 2))).limit(0)).count() == 0
