"""Default spells, survival, repayment behaviour and stage restatements on small made-up histories, and the runs built on them."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from provisio.operators import behaviour, defaults, evidence, restatement
from provisio.plans import calibrated_run, jobs
from provisio.sources.schemas import FEED, HISTORY

ROWS = "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, SK_DPD long"


@pytest.fixture(scope="module")
def history(spark):
    """Loan 1 defaults twice and changes its client, loan 2 never defaults, loan 3 has a month of unknown DPD in its last spell."""
    months = {1: [0, 95, 120, 10, 91, 0], 2: [0, 0, 31], 3: [100, None, 130]}
    rows = [(loan, 10 if loan < 3 else 30, at - len(dpd), value) for loan, dpd in months.items() for at, value in enumerate(dpd)]
    rows[5] = (1, 20, -1, 0)
    return spark.createDataFrame(rows, ROWS)


def test_default_episodes(history):
    wanted = [(1, 1, -5, -4, 120, -3), (1, 2, -2, -2, 91, -1), (3, 1, -3, -1, 130, None)]
    assert sorted(map(tuple, defaults.default_episodes(history).collect())) == wanted
    assert sorted(map(tuple, defaults.default_episodes(history.union(history)).collect())) == wanted
    assert defaults.default_episodes(history.limit(0)).count() == 0


def test_default_survival(history):
    got = [tuple(r) for r in defaults.default_survival(history.union(history)).orderBy("MOB").collect()]
    assert got == [(0, 3, 1, pytest.approx(1 / 3), pytest.approx(2 / 3)), (1, 2, 1, 0.5, pytest.approx(1 / 3)), (2, 1, 0, 0.0, pytest.approx(1 / 3))]
    assert defaults.default_survival(history.limit(0)).count() == 0


def test_behaviour_of_each_client(spark, history):
    apps = spark.createDataFrame([(10,), (20,), (30,), (40,)], "SK_ID_CURR long")
    got = {r[0]: tuple(r)[1:] for r in behaviour.behavioural_features(apps, history.union(history)).collect()}
    assert got == {10: (1, 2, 8, 120, 120, 0.5), 20: (1, 1, 1, 0, 0, 0.0), 30: (1, 1, 3, 130, 130, pytest.approx(2 / 3)), 40: (0, 0, 0, 0, 0, 0.0)}
    old = history.withColumn("MONTHS_BALANCE", F.col("MONTHS_BALANCE") - 12)
    assert {r.MAX_DPD_12M for r in behaviour.behavioural_features(apps, old).collect()} == {0}


def test_information_value_without_defaults(spark, data_dir):
    apps = jobs._apps(spark, os.path.join(data_dir, "sf0.001"))
    rows = evidence.information_value(apps.filter("TARGET = 0"), numeric=["AMT_CREDIT"], categorical=["NAME_INCOME_TYPE"]).collect()
    assert rows and all(r.WOE is None and r.IV is None and r.DEFAULTS == 0 for r in rows)


def test_restatements_follow_deliveries(spark):
    """A correction, a correction of the correction in the same month, a new loan, and a loan that moves to another client."""
    def row(loan, client, month, dpd, *when):
        return (loan, client, month, None, None, None, dpd, None, *when)

    order = ["SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF"]
    assert HISTORY.names == order and FEED.names == [*order, "INGESTED_AT"]
    history = spark.createDataFrame([row(1, 10, -2, 0), row(1, 10, -1, 0), row(2, 20, -1, 0)], HISTORY)

    def day(month, number):
        return dt.datetime(2026, month, number, 12, tzinfo=dt.timezone.utc)

    feed = spark.createDataFrame([
        row(1, 10, -1, 95, day(1, 5)), row(1, 10, -1, 40, day(3, 1)), row(1, 10, -1, 0, day(3, 2)),
        row(3, 30, 0, 100, day(3, 9)), row(2, 21, -1, 0, day(4, 1))], FEED)
    got = sorted(restatement.stage_restatements(history, feed).collect(), key=lambda r: (r[0], r[1]))
    january, march, april = (dt.date(2026, number, 1) for number in (1, 3, 4))
    assert [tuple(r) for r in got] == [(10, january, 1, 3), (10, march, 3, 1), (20, april, 1, None), (21, april, None, 1), (30, march, None, 3)]
    assert restatement.stage_restatements(history, feed.limit(0)).count() == 0


def test_calibrated_losses(spark, data_dir):
    rows = jobs.calibrated_ecl_run(spark, os.path.join(data_dir, "sf0.001")).collect()
    rate = calibrated_run.long_run_default_rate(spark.table("observed_default_rate"))
    survival = {r.MOB: r.SURVIVAL for r in spark.table("default_survival").collect()}
    factor = (1 - survival[max(survival)]) / (1 - survival[max(m for m in survival if m <= 12)])
    assert sum(r.PD_12M for r in rows) / len(rows) == pytest.approx(rate, rel=1e-6)
    shifts = [math.log(r.PD_12M / (1 - r.PD_12M)) - math.log(r.PD / (1 - r.PD)) for r in rows]
    assert max(shifts) - min(shifts) < 1e-6
    for r in rows:
        assert r.PD_LIFETIME == pytest.approx(min(1, r.PD_12M * factor))
        assert r.ECL == pytest.approx((r.PD_12M if r.IFRS9_STAGE == 1 else r.PD_LIFETIME) * r.LGD * r.EAD)


def test_no_calibration_without_early_defaults(spark, history):
    assert calibrated_run.lifetime_factor(defaults.default_survival(history.filter("SK_ID_PREV = 2"))) is None
    assert calibrated_run.lifetime_factor(defaults.default_survival(history.limit(0))) is None
    assert calibrated_run.long_run_default_rate(spark.createDataFrame([], "MONTHS_BALANCE long, IFRS9_STAGE int, LOANS long, DEFAULTED long")) is None
