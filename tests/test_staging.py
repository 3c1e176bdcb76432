"""Staging, client stage, cohorts and vintage on a small hand-built history."""

from provisio.operators import staging, vintage

HIST = "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, SK_DPD long"
# (loan, client, month, dpd): jump rule, limits, cure, gaps, NULL DPD, a client without application.
ROWS = [
    (101, 1, -3, 0), (101, 1, -2, 30), (101, 1, -1, 30),
    (102, 1, -3, 31), (102, 1, -2, 90),
    (201, 2, -3, 0), (201, 2, -2, 91), (201, 2, -1, 0),
    (301, 3, -4, 0), (301, 3, -1, 30),
    (401, 4, -1, 120),
    (501, 9, -1, 30),
    (601, 5, -2, None), (601, 5, -1, 30),
]
EXPECTED = {  # (loan, month) -> (previous dpd, stage)
    (101, -3): (0, 1), (101, -2): (0, 2), (101, -1): (30, 1),
    (102, -3): (0, 2), (102, -2): (31, 2),
    (201, -3): (0, 1), (201, -2): (0, 3), (201, -1): (91, 1),
    (301, -4): (0, 1), (301, -1): (0, 2),
    (401, -1): (0, 3), (501, -1): (0, 2),
    (601, -2): (0, 1), (601, -1): (None, 1),
}


def _hist(spark, rows=ROWS):
    return spark.createDataFrame(rows, HIST)


def test_monthly_stage_rules(spark):
    out = {(r.SK_ID_PREV, r.MONTHS_BALANCE): (r.SK_DPD_PREV_MONTH, r.IFRS9_STAGE)
           for r in staging.monthly_stage(_hist(spark)).collect()}
    assert out == EXPECTED


def test_latest_month_is_per_loan(spark):
    rows = staging.monthly_stage(_hist(spark)).collect()
    assert {(r.SK_ID_PREV, r.LATEST_MONTH) for r in rows} == {
        (101, -1), (102, -2), (201, -1), (301, -1), (401, -1), (501, -1), (601, -1)}


def test_client_stage(spark):
    got = {tuple(r) for r in staging.client_stage(staging.monthly_stage(_hist(spark))).collect()}
    assert got == {(1, 2, 90, 2), (2, 1, 0, 1), (3, 2, 30, 1), (4, 3, 120, 1), (5, 1, 30, 1), (9, 2, 30, 1)}


def test_vintage_point_in_time(spark):
    got = {(r.COHORT, r.MOB): (r.TOTAL_LOANS, r.DEFAULT_COUNT, r.DEFAULT_RATE_PCT)
           for r in vintage.vintage(_hist(spark)).collect()}
    assert got == {(-4, 0): (1, 0, 0.0), (-4, 3): (1, 0, 0.0), (-3, 0): (3, 0, 0.0), (-3, 1): (3, 1, 33.33),
                   (-3, 2): (2, 0, 0.0), (-2, 0): (1, 0, 0.0), (-2, 1): (1, 0, 0.0), (-1, 0): (2, 1, 50.0)}


def test_loan_under_two_clients_pairs_twice(spark):
    rows = [(7, 70, -3, 100), (7, 70, -2, 100), (7, 71, -1, 100)]
    cohorts = {tuple(r) for r in vintage.loan_cohort(_hist(spark, rows)).collect()}
    assert cohorts == {(7, 70, -3), (7, 71, -1)}
    total = sum(r.DEFAULT_COUNT for r in vintage.vintage(_hist(spark, rows)).collect())
    assert total == 6  # three rows, each paired with two cohort rows


def test_duplicate_months_break_ties_by_dpd(spark):
    rows = [(8, 80, -2, 40), (8, 80, -2, None), (8, 80, -1, 0), (8, 80, -1, 0)]
    staged = staging.monthly_stage(_hist(spark, rows)).collect()
    prev = sorted((r.MONTHS_BALANCE, r.SK_DPD if r.SK_DPD is not None else -1, r.SK_DPD_PREV_MONTH)
                  for r in staged)
    assert prev == [(-2, -1, 0), (-2, 40, None), (-1, 0, 0), (-1, 0, 40)]
    client = staging.client_stage(staging.monthly_stage(_hist(spark, rows))).collect()
    assert [tuple(r) for r in client] == [(80, 1, 0, 1)]


def test_stage_as_of_uses_only_past_rows(spark):
    got = {tuple(r) for r in staging.stage_as_of(_hist(spark), as_of=-3).collect()}
    # Loan 102's -2 row and later rows are unseen at -3; loan 401 had not started.
    assert got == {(1, -3, 2, 31, 2), (2, -3, 1, 0, 1), (3, -3, 1, 0, 1)}


def test_migration_counts_pairs_at_later_month(spark):
    got = {(r.MONTHS_BALANCE, r.FROM_STAGE, r.TO_STAGE): r.TRANSITIONS
           for r in staging.stage_migration(_hist(spark)).collect()}
    assert got == {(-2, 1, 2): 1, (-1, 2, 1): 1, (-2, 2, 2): 1, (-2, 1, 3): 1, (-1, 3, 1): 1,
                   (-1, 1, 2): 1, (-1, 1, 1): 1}


def test_partitioning_does_not_change_staging(spark):
    df = _hist(spark)
    a = sorted(map(tuple, staging.monthly_stage(df).collect()), key=str)
    b = sorted(map(tuple, staging.monthly_stage(df.repartition(7)).collect()), key=str)
    assert a == b


def test_approximate_vintage_is_within_five_percent(spark, data_dir):
    from provisio.operators import vintage
    from provisio.sources import tables

    history = tables.read_history(spark, f"{data_dir}/sf0.01/pos_cash_balance.parquet")
    exact = {(r["COHORT"], r["MOB"]): r["TOTAL_LOANS"] for r in vintage.vintage(history).collect()}
    for r in vintage.approx_vintage(history).collect():
        want = exact[r["COHORT"], r["MOB"]]
        assert abs(r["TOTAL_LOANS"] - want) <= 0.05 * want
