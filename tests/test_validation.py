"""Validation metrics against brute force and worked examples."""

import random

import pytest

from provisio.operators import validation


def _scored(spark, rows):
    return spark.createDataFrame(rows, "TARGET long, PD double")


def test_worked_example(spark):
    s = _scored(spark, [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)])
    a = validation.auc_gini(s).first()
    assert (a.N_POS, a.N_NEG, a.AUC, a.GINI) == (2, 2, 0.875, 0.75)
    assert validation.brier(s).first().BRIER == pytest.approx(0.1425)
    roc = [tuple(r) for r in validation.roc_curve(s).collect()]
    assert roc == [(None, 0.0, 0.0), (0.8, 0.0, 0.5), (0.4, 0.5, 1.0), (0.1, 1.0, 1.0)]


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_matches_all_pairs(spark, seed):
    rnd = random.Random(seed)
    rows = [(int(rnd.random() < 0.3), round(rnd.random(), 2)) for _ in range(400)]
    got = validation.auc_gini(_scored(spark, rows).repartition(6)).first().AUC
    assert got == pytest.approx(_brute_auc(rows), rel=1e-12)
    approx = validation.approx_auc(_scored(spark, rows)).first().AUC
    assert abs(approx - _brute_auc(rows)) <= 0.002


def test_auc_null_for_one_class(spark):
    a = validation.auc_gini(_scored(spark, [(0, 0.1), (0, 0.2)])).first()
    assert a.AUC is None and a.GINI is None and a.N_POS == 0


def test_roc_thinning_against_brute_force(spark):
    rnd = random.Random(9)
    rows = [(int(rnd.random() < 0.4), rnd.choice([0.1, 0.2, 0.3, 0.4, 0.5, 0.6])) for _ in range(300)]
    pts = sorted({p for _, p in rows}, reverse=True)
    cnt = [(sum(1 for y, q in rows if q == p and y == 1), sum(1 for y, q in rows if q == p and y == 0)) for p in pts]
    P, N = sum(c[0] for c in cnt), sum(c[1] for c in cnt)
    keep, tp, fp = [(None, 0.0, 0.0)], 0, 0
    for i, p in enumerate(pts):
        tp, fp = tp + cnt[i][0], fp + cnt[i][1]
        interior = 0 < i < len(pts) - 1
        if not interior or cnt[i] != cnt[i + 1]:
            keep.append((p, fp / N, tp / P))
    assert [tuple(r) for r in validation.roc_curve(_scored(spark, rows)).collect()] == keep


def test_psi_examples(spark):
    def one(e, a):
        ex = spark.createDataFrame([(x,) for x in e], "PD double")
        ac = spark.createDataFrame([(x,) for x in a], "PD double")
        return validation.psi(ex, ac).first()
    r = one([0.05, 0.05, 0.15, 0.15], [0.05, 0.15, 0.15, 0.15])
    assert r.PSI == pytest.approx(0.274653, abs=1e-6) and r.PSI_STATUS == "REVIEW NEEDED"
    assert one([0.05, 0.15], [0.15, 0.15]).PSI == pytest.approx(4.604318, abs=1e-6)
    same = one([0.05, 0.33, 0.9], [0.05, 0.33, 0.9])
    assert same.PSI == 0.0 and same.PSI_STATUS == "STABLE"


def test_psi_bins_follow_float_edges(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.3, 0.6, 0.7, 1.0, 1.5]], "x double")
    got = [r.b for r in df.select(validation.bin_index(df.x, validation.psi_edges()).alias("b")).collect()]
    assert got == [0, 2, 5, 6, 9, None]


def test_density_matches_numpy(spark):
    import numpy as np
    rnd = random.Random(3)
    rows = [(int(rnd.random() < 0.2), rnd.random()) for _ in range(500)] + [(2, 0.4), (2, 0.4)]
    got = {(r.TARGET, r.BIN): (r.COUNT, r.DENSITY) for r in validation.pd_density(_scored(spark, rows)).collect()}
    for label in (0, 1, 2):
        vals = np.array([p for y, p in rows if y == label])
        counts, edges = np.histogram(vals, bins=50)
        dens, _ = np.histogram(vals, bins=50, density=True)
        for b in range(50):
            assert got[(label, b)][0] == counts[b]
            assert got[(label, b)][1] == pytest.approx(dens[b], rel=1e-9)
