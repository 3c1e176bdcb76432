"""The penalised logistic fit against a NumPy Newton solver and the worked example."""

import numpy as np
import pytest

from provisio.operators import model


def _numpy_fit(x, y, w, c):
    xb = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xb.shape[1])
    pen = np.ones_like(theta)
    pen[-1] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ theta))
        g = pen * theta + c * xb.T @ (w * (p - y))
        h = np.diag(pen) + c * (xb * (w * p * (1 - p))[:, None]).T @ xb
        theta = theta - np.linalg.solve(h, g)
    return theta


def _gradient(x, y, w, c, theta):
    xb = np.hstack([x, np.ones((len(x), 1))])
    pen = np.ones_like(theta)
    pen[-1] = 0
    p = 1 / (1 + np.exp(-xb @ theta))
    return pen * theta + c * xb.T @ (w * (p - y))


def test_two_point_regulariser(spark):
    df = spark.createDataFrame([(0, -1.0), (1, 1.0)], "TARGET long, x1 double")
    m = model.fit_pd_model(df, ["x1"], ["x"], {0: 1.0, 1: 1.0})
    assert m.coefficients[0] == pytest.approx(0.095242, abs=1e-6)
    assert m.intercept == pytest.approx(0.0, abs=1e-9)


def test_matches_numpy_and_gradient_is_small(spark):
    rng = np.random.default_rng(0)
    n, d = 600, 5
    x = rng.normal(size=(n, d))
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ np.array([1.0, -0.5, 0.2, 0.0, 2.0]) - 1.5)))).astype(float)
    weights = {0: n / (2 * (y == 0).sum()), 1: n / (2 * (y == 1).sum())}
    w = np.where(y == 1, weights[1], weights[0])
    rows = [(int(y[i]), *map(float, x[i])) for i in range(n)]
    cols = [f"x{i}" for i in range(d)]
    df = spark.createDataFrame(rows, "TARGET long, " + ", ".join(f"{c} double" for c in cols)).repartition(4)
    m = model.fit_pd_model(df, cols, cols, weights)
    ref = _numpy_fit(x, y, w, 0.1)
    got = np.array(m.coefficients + [m.intercept])
    assert np.allclose(got, ref, rtol=1e-8, atol=1e-10)
    g0 = np.linalg.norm(_gradient(x, y, w, 0.1, np.zeros(d + 1)))
    assert np.linalg.norm(_gradient(x, y, w, 0.1, got)) <= 1e-6 * g0
    lb = model.fit_pd_model(df, cols, cols, weights, solver="lbfgs")
    assert np.allclose(np.array(lb.coefficients + [lb.intercept]), ref, atol=1e-3)


def test_start_from_a_sample_gives_the_same_fit(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    y = (rng.random(3000) < 1 / (1 + np.exp(2 - x[:, 0]))).astype(int)
    df = spark.createDataFrame([(int(a), *map(float, b)) for a, b in zip(y, x, strict=True)], "TARGET long, a double, b double, c double").cache()
    whole = model.fit_pd_model(df, ["a", "b", "c"], ["a", "b", "c"], {0: 1.0, 1: 3.0})
    monkeypatch.setattr(model, "SAMPLE_ROWS", 500)
    sampled = model.fit_pd_model(df, ["a", "b", "c"], ["a", "b", "c"], {0: 1.0, 1: 3.0})
    assert whole.iterations == 1 and 1 < sampled.iterations <= 5
    assert np.allclose(whole.coefficients + [whole.intercept], sampled.coefficients + [sampled.intercept], rtol=1e-8)
    df.unpersist()


def test_scores_are_probabilities(spark):
    df = spark.createDataFrame([(0, -2.0), (1, 2.0), (0, 0.5), (1, -0.5)], "TARGET long, x1 double")
    m = model.fit_pd_model(df, ["x1"], ["x"], {0: 1.0, 1: 1.0})
    pds = [r.PD for r in model.score(df, m).collect()]
    assert all(0 < p < 1 for p in pds)
    table = {r.FEATURE: r.COEFFICIENT for r in m.coefficient_table(spark).collect()}
    assert set(table) == {"x", "(intercept)"}


def test_passes_read_blocks_of_many_rows(spark):
    """A pass gets its rows packed, and sums them right also where e^−z would overflow."""
    rows = spark.createDataFrame([(1.0, 2.0, -900.0), (0.0, 1.0, 0.5), (0.0, 3.0, 900.0)], "_y double, _w double, x double")
    blocks = [r[0] for r in rows.coalesce(1).mapInArrow(model._packer(), "block binary").collect()]
    assert len(blocks) == 1
    with np.errstate(over="raise"):
        sums = model._adder(np.array([1.0, 0.0]))(np.zeros(7), blocks[0])
    p = 1 / (1 + np.exp(-0.5))
    slope = p * (1 - p)
    assert np.allclose(sums, [2 * 900 + np.log1p(np.exp(0.5)) + 3 * 900, 2 * 900 + 0.5 * p + 3 * 900, -2 + p + 3,
                              0.25 * slope, 0.5 * slope, 0.5 * slope, slope])


def test_sample_holds_extreme_rows(spark, monkeypatch):
    """Rows far outside the rest, made up for the test, are all in the solver's sample, whose weights stand for all rows."""
    monkeypatch.setattr(model, "SAMPLE_ROWS", 1_000)
    extreme = "id % 5000 = 0"
    rows = spark.range(20_000).selectExpr("double(id % 2) AS _y", "2D AS _w", f"if({extreme}, 200D, double(id % 3 - 1)) AS x")
    sample = model._sample(rows).toPandas()
    assert list(sample["_w"][sample["x"] == 200]) == [2.0] * 4
    assert len(sample) <= 1_100 and sample["_w"].sum() == pytest.approx(40_000, rel=0.2)
