"""Physical plans keep the properties that matter at scale."""

import contextlib
import io
import os

from provisio.plans import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_staging_uses_one_exchange_and_no_python(spark, data_dir):
    plan = _plan(jobs.monthly_stage(spark, _folder(data_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan and "SinglePartition" not in plan


def test_vintage_shuffles_history_once(spark, data_dir):
    plan = _plan(jobs.vintage(spark, _folder(data_dir)))
    assert plan.count("hashpartitioning(SK_ID_PREV") == 1
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_month_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.stage_as_of(spark, _folder(data_dir)))
    assert "PushedFilters: [IsNotNull(MONTHS_BALANCE), LessThanOrEqual(MONTHS_BALANCE,-6)]" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.client_stage(spark, _folder(data_dir)))
    assert "ReadSchema: struct<SK_ID_PREV:bigint,SK_ID_CURR:bigint,MONTHS_BALANCE:bigint,SK_DPD:bigint>" in plan


def test_no_cross_joins_in_reports(spark, data_dir):
    for name in ("stage_from_history", "history_without_application", "feed_history_merge"):
        df = getattr(jobs, name)(spark, _folder(data_dir))
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
