"""Loss, stress and reports on six hand-built clients with known results."""

import pytest

from provisio.operators import loss, reports

SCORED = "SK_ID_CURR long, PD double, FLAG_OWN_REALTY string, AMT_CREDIT double"
# (client, PD, realty flag, credit, history stage or None when the client has no history)
CLIENTS = [
    (1, 0.2, "Y", 100000.0, 2), (2, 0.06, "N", 200000.0, 1), (3, 0.456, None, 40000.0, 2),
    (4, 0.8, "Y", 50000.0, 3), (5, 0.6, "N", None, 1), (6, 0.3, "Y", 80000.0, None),
]


@pytest.fixture()
def results(spark):
    scored = spark.createDataFrame([c[:4] for c in CLIENTS], SCORED)
    stages = spark.createDataFrame([(c, s) for c, _, _, _, s in CLIENTS if s is not None],
                                   "SK_ID_CURR long, CURRENT_STAGE int")
    return loss.ecl_results(scored, stages)


def test_results_rows(results):
    got = {r.SK_ID_CURR: r for r in results.collect()}
    expect = {1: (0.45, 100000, 9000, 740, 2), 2: (0.75, 200000, 3000, 817, 1), 3: (0.75, 40000, 13680, 599.2, 2),
              4: (0.45, 50000, 18000, 410, 3), 5: (0.75, 80000, 12000, 520, 1), 6: (0.45, 80000, 3600, 685, 1)}
    for k, (lgd, ead, ecl, score, stage) in expect.items():
        r = got[k]
        assert (r.LGD, r.EAD, r.IFRS9_STAGE) == (lgd, ead, stage)
        assert r.ECL == pytest.approx(ecl, rel=1e-9)
        assert r.SCORE == pytest.approx(score, rel=1e-9)


def test_loss_bounds(results):
    for r in results.collect():
        assert 0 <= r.ECL <= r.LGD * r.EAD + 1e-9


def test_stage_from_pd_alone(spark):
    scored = spark.createDataFrame([(c, p) for c, p, _, _, _ in CLIENTS] + [(7, 0.5), (8, 0.2)],
                                   "SK_ID_CURR long, PD double")
    got = {r.SK_ID_CURR: r.CURRENT_STAGE for r in loss.stages_from_pd(scored).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3, 5: 3, 6: 2, 7: 2, 8: 1}


def test_portfolio_risk(results):
    got = [tuple(r) for r in reports.portfolio_risk(results).collect()]
    assert got == [(1, 3, 360000.0, 18600.0, 32.0, 65.0, 5.17), (2, 2, 140000.0, 22680.0, 32.8, 60.0, 16.2),
                   (3, 1, 50000.0, 18000.0, 80.0, 45.0, 36.0)]


def test_scorecard_performance(results):
    got = {r.Client_Group: tuple(r)[1:] for r in reports.scorecard_performance(results).collect()}
    assert got == {"Default": (1, 410.0, 410.0, 410.0, 80.0), "Non-Default": (5, 672.2, 520.0, 817.0, 32.32)}


def test_booking_profile_bands(results):
    got = [(r.Score_Band, r.Stage, r.Num_Clients) for r in reports.booking_profile(results).collect()]
    assert got == [("300-449 (High Risk)", 3, 1), ("450-599 (Medium Risk)", 1, 1), ("600-749 (Low Risk)", 1, 1),
                   ("600-749 (Low Risk)", 2, 1), ("750-850 (Very Low Risk)", 1, 1), ("Out of Range", 2, 1)]


def test_ecl_by_stage_shows_empty_stages(spark, results):
    got = [tuple(r) for r in reports.ecl_by_stage(results.filter("IFRS9_STAGE <> 2")).collect()]
    assert got == [(1, pytest.approx(18600.0)), (2, 0.0), (3, pytest.approx(18000.0))]


def test_shares_and_mix(results):
    dist = [tuple(r) for r in reports.stage_distribution(results).collect()]
    assert dist == [(1, 3, 0.5), (2, 2, pytest.approx(1 / 3)), (3, 1, pytest.approx(1 / 6))]
    mix = {r.COLLATERAL: (r.NUM_CLIENTS, r.TOTAL_EAD) for r in reports.collateral_mix(results).collect()}
    assert mix == {"secured": (3, 230000.0), "unsecured": (3, 320000.0)}
