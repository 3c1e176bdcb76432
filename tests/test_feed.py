"""Feed upsert against a brute-force merge, and idempotence."""

import datetime as dt

from provisio.operators import feed, staging

H = ("SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, CNT_INSTALMENT double, CNT_INSTALMENT_FUTURE double, "
     "NAME_CONTRACT_STATUS string, SK_DPD long, SK_DPD_DEF long")
T = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_newest_delivery_wins(spark):
    hist = spark.createDataFrame([(1, 9, -2, 6.0, 2.0, "Active", 0, 0), (1, 9, -1, 6.0, 1.0, "Active", 0, 0),
                                  (1, 9, -1, 6.0, 1.0, "Active", 0, 0), (2, 8, -1, 6.0, 1.0, "Active", 40, 0)], H)
    rows = [(1, 9, -1, 6.0, 1.0, "Active", 31, 0, T), (1, 9, -1, 6.0, 1.0, "Active", 95, 0, T),
            (1, 9, -1, 6.0, 1.0, "Active", None, 0, T + dt.timedelta(seconds=-5)),
            (1, 9, 0, 6.0, 0.0, "Active", None, 0, T), (1, 9, 0, 6.0, 0.0, "Active", 10, 0, T)]
    fd = spark.createDataFrame(rows, H + ", INGESTED_AT timestamp")
    merged = feed.merge_feed(hist, fd)
    got = sorted((r.SK_ID_PREV, r.MONTHS_BALANCE, r.SK_DPD) for r in merged.collect())
    assert got == [(1, -2, 0), (1, -1, 95), (1, 0, 10), (2, -1, 40)]
    again = sorted((r.SK_ID_PREV, r.MONTHS_BALANCE, r.SK_DPD) for r in feed.merge_feed(merged, fd).collect())
    assert again == got
    stages = {r.SK_ID_CURR: r.CURRENT_STAGE for r in staging.client_stage(staging.monthly_stage(merged)).collect()}
    assert stages == {9: 1, 8: 2}


def test_months_without_deliveries_are_not_joined(spark):
    hist = spark.createDataFrame([(1, 9, m, 6.0, 2.0, "Active", 0, 0) for m in (-3, -2, -1, None)], H)
    fd = spark.createDataFrame([(1, 9, -1, 6.0, 1.0, "Active", 31, 0, T)], H + ", INGESTED_AT timestamp")
    merged = feed.merge_feed(hist, fd)
    assert sorted((r.MONTHS_BALANCE or 9, r.SK_DPD) for r in merged.collect()) == [(-3, 0), (-2, 0), (-1, 31), (9, 0)]
    assert "(MONTHS_BALANCE#" in (plan := merged._jdf.queryExecution().optimizedPlan().toString())
    assert plan.index("Union") < plan.index("Join LeftAnti")
