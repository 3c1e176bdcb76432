"""Imputation, derived inputs, dummies, split sizes and scaling."""

import math
import random

import numpy as np
import pytest

from provisio.operators import features, quantiles, scaling


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    assert quantiles.exact_medians(df, ["x"]) == {"x": 2.5}


@pytest.mark.parametrize("n", [1, 2, 101, 1000])
def test_bracketed_median_matches_numpy(spark, n):
    rnd = random.Random(n)
    # Heavy ties and a long tail, including missing values.
    vals = [float(rnd.choice([0, 0, 0, 1, 2, rnd.randint(0, 50), rnd.random() * 1e6])) for _ in range(n)]
    rows = [(v,) for v in vals] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double").repartition(5)
    got = quantiles.exact_medians(df, ["x"], accuracy=200)["x"]
    assert got == pytest.approx(float(np.median(vals)), rel=1e-12)


def test_median_of_few_whole_numbers_needs_no_pass_over_values(spark, monkeypatch):
    df = spark.range(1000).selectExpr("double(id % 3) AS x")
    monkeypatch.setattr(quantiles.F, "inline", None)    # what puts values side by side
    assert quantiles.exact_medians(df, ["x"]) == {"x": 1.0}


def test_empty_column_fails_naming_it(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, EXT_SOURCE_1 double")
    with pytest.raises(quantiles.EmptyColumnError, match="EXT_SOURCE_1"):
        quantiles.exact_medians(df, ["EXT_SOURCE_1"], fail_on_empty=True)


def test_approx_median_rank_within_tolerance(spark):
    vals = [float(i % 997) * 1.5 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = quantiles.approx_medians(df, ["x"])["x"]
    srt = sorted(vals)
    n = len(srt)
    lo, hi = (n + 1) / 2 - 0.001 * n, (n + 1) / 2 + 0.001 * n
    ranks = [i + 1 for i, v in enumerate(srt) if v == got]
    assert any(lo <= r <= hi for r in ranks)


def test_ratio_age_and_employment(spark):
    rows = [(1, 100.0, 200.0, -10950, -730), (2, 0.0, 300.0, -10950, 365243),
            (3, None, 500.0, -10950, -730), (4, 400.0, 400.0, -10950, -730)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, AMT_INCOME_TOTAL double, AMT_CREDIT double, "
                                     "DAYS_BIRTH long, DAYS_EMPLOYED long")
    med = {"AMT_INCOME_TOTAL": 100.0, "AMT_CREDIT": 350.0, "DAYS_BIRTH": -10950.0, "DAYS_EMPLOYED": -730.0}
    imputed = df.select("SK_ID_CURR", *features.impute_columns(df, med, list(med)))
    got = {r.SK_ID_CURR: r for r in features.derived_features(imputed).collect()}
    assert [got[i].CREDIT_INCOME_RATIO for i in (1, 2, 3, 4)] == [2.0, 2.0, 5.0, 1.0]
    assert got[1].AGE_YEARS == 30.0
    assert (got[1].YEARS_EMPLOYED, got[2].YEARS_EMPLOYED) == (2.0, 0.0)


def test_one_hot_levels_sorted_first_dropped(spark):
    # Made-up levels: case, leading space and accents must stay distinct.
    vals = ["b", "a", "c", None, "B", " a", "é"]
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vals)],
                               "SK_ID_CURR long, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
                               "NAME_INCOME_TYPE string")
    levels = features.learn_levels(df)
    assert levels["NAME_EDUCATION_TYPE"] == sorted(v for v in vals if v is not None)
    long = features.one_hot_long(df, levels).collect()
    kept = sorted({r.LEVEL for r in long})
    assert kept == sorted(v for v in vals if v is not None)[1:]
    for r in long:
        assert r.VALUE == int(vals[r.SK_ID_CURR] == r.LEVEL)
        assert r.FEATURE == "NAME_EDUCATION_TYPE_" + r.LEVEL


def test_weights_and_scaling(spark):
    train = spark.createDataFrame([(1, 1.0, 7.0)] + [(0, 3.0, 7.0)] * 9, "TARGET long, a double, c double")
    w = {r.TARGET: r.WEIGHT for r in scaling.class_weights(train).collect()}
    assert w == {1: 5.0, 0: pytest.approx(5 / 9)}
    sc = scaling.fit_standardizer(spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, c double"), ["a", "c"])
    out = [tuple(r) for r in sc.transform(spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, c double")).collect()]
    assert out == [(-1.0, 0.0), (1.0, 0.0)]


def test_standardizer_takes_columns_in_groups(spark, monkeypatch):
    monkeypatch.setattr(scaling, "PASS_COLUMNS", 2)
    sc = scaling.fit_standardizer(spark.createDataFrame([(1.0, 7.0, 2.0), (3.0, 7.0, 8.0)], "a double, b double, c double"), ["a", "b", "c"])
    assert (sc.means, sc.scales) == ([2.0, 7.0, 5.0], [1.0, 1.0, 3.0])
