"""Streams over split, out-of-order history files equal the batch results, across restarts."""

import glob
import os

from pyspark.sql import functions as F

from provisio.operators import staging
from provisio.plans import jobs, model_run, saved_model
from provisio.sources import tables
from provisio.sources.store import TableStore
from provisio.streaming import feed_stream, scoring_stream, staging_stream


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


def test_staging_stream_with_restart(spark, data_dir, scratch):
    hist = tables.read_history(spark, os.path.join(data_dir, "sf0.001", "pos_cash_balance.parquet"))
    # Deliver the history in three files, newest months first, over two runs of the stream.
    src = os.path.join(scratch, "incoming")
    parts = [hist.filter("MONTHS_BALANCE >= -3"), hist.filter("MONTHS_BALANCE < -3 AND MONTHS_BALANCE >= -30"),
             hist.filter("MONTHS_BALANCE < -30")]
    cp = os.path.join(scratch, "cp")
    parts[0].coalesce(1).write.parquet(os.path.join(src, "a"))
    staging_stream.run_staging_stream(spark, src + "/*", cp)
    early = staging_stream.client_table(spark, cp).count()
    assert early > 0
    for i, p in enumerate(parts[1:], start=1):
        p.coalesce(1).write.parquet(os.path.join(src, "abc"[i]))
    staging_stream.run_staging_stream(spark, src + "/*", cp)
    staging_stream.run_staging_stream(spark, src + "/*", cp)     # a restart with nothing new changes nothing
    want_staged = staging.monthly_stage(hist)
    assert _sorted(staging_stream.staged_table(spark, cp).collect()) == _sorted(want_staged.collect())
    want_clients = staging.client_stage(want_staged)
    assert _sorted(staging_stream.client_table(spark, cp).collect()) == _sorted(want_clients.collect())


def test_staging_stream_writes_buckets_without_sorting(spark, scratch, monkeypatch):
    spark.sql("CREATE TABLE rows_by_bucket (id BIGINT, bucket INT) USING parquet PARTITIONED BY (bucket)")
    write, plans = staging_stream._replace_buckets, []

    def plan(session):
        return session.sql("EXPLAIN INSERT INTO rows_by_bucket SELECT id, CAST(id % 16 AS INT) FROM range(100)").first()[0]

    def explain_and_write(rows, path):
        plans.append(plan(rows.sparkSession))
        write(rows, path)

    monkeypatch.setattr(staging_stream, "_replace_buckets", explain_and_write)
    # A made-up history: 30 loans of 10 months.
    history = spark.range(300).selectExpr("id % 30 AS SK_ID_PREV", "id % 7 AS SK_ID_CURR", "-(id div 30) AS MONTHS_BALANCE", "id % 120 AS SK_DPD")
    history.write.parquet(f"{scratch}/rows")
    cp = staging_stream.run_staging_stream(spark, f"{scratch}/rows", f"{scratch}/cp")
    assert len(plans) == 2 and not any("Sort" in p for p in plans)
    assert "Sort" in plan(spark)     # the caller's session keeps its settings
    want = staging.client_stage(staging.monthly_stage(history))
    assert _sorted(staging_stream.client_table(spark, cp).collect()) == _sorted(want.collect())


def test_feed_stream_counts_late_rows(spark, data_dir, scratch):
    fd = tables.read_feed(spark, os.path.join(data_dir, "sf0.001", "pos_cash_feed.parquet"))
    src = os.path.join(scratch, "feed")
    fd.filter("INGESTED_AT >= '2026-04-01'").coalesce(1).write.parquet(os.path.join(src, "new"))
    cp = os.path.join(scratch, "cp")
    feed_stream.run_feed_arrivals(spark, src + "/*", cp, glob=None)
    fd.filter("INGESTED_AT < '2026-04-01'").coalesce(1).write.parquet(os.path.join(src, "old"))
    got = feed_stream.run_feed_arrivals(spark, src + "/*", cp, glob=None).collect()
    want = (fd.withColumn("DAY", feed_stream.utc_day(F.col("INGESTED_AT"))).groupBy("DAY")
            .agg(F.count(F.lit(1)).alias("ROWS"), F.count_distinct("SK_ID_PREV").alias("LOANS"),
                 F.count_if(F.col("MONTHS_BALANCE") == 0).alias("NEW_MONTH_ROWS"),
                 F.count_if(F.col("SK_DPD") > 90).alias("ARREARS_90_ROWS")).collect())
    assert _sorted(got) == _sorted(want)


def test_registered_streams_read_single_files_and_folders(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("pos_cash_balance", "pos_cash_feed"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = staging.client_stage(staging.monthly_stage(tables.read_history(spark, f"{source}/pos_cash_balance.parquet")))
    days = None
    for folder in (source, scratch):
        got = staging_stream.run_client_stage_stream(spark, folder)
        assert _sorted(got.collect()) == _sorted(want.select(*got.columns).collect())
        arrived = _sorted(jobs.feed_arrivals_by_day(spark, folder).collect())
        assert arrived and arrived == (days or arrived)
        days = arrived


def test_a_batch_leaves_other_buckets_alone(spark, data_dir, scratch):
    hist = tables.read_history(spark, os.path.join(data_dir, "sf0.001", "pos_cash_balance.parquet"))
    hist.coalesce(1).write.parquet(f"{scratch}/in/a")
    staging_stream.run_staging_stream(spark, f"{scratch}/in/*", f"{scratch}/cp")
    loan = hist.first().SK_ID_PREV

    def files():
        return {path for path in glob.glob(f"{scratch}/cp/state/*/bucket=*/*.parquet")}

    before = files()
    late = hist.where(F.col("SK_ID_PREV") == loan).limit(1).withColumn("SK_DPD", F.lit(500).cast("long"))
    late.coalesce(1).write.parquet(f"{scratch}/in/b")
    staging_stream.run_staging_stream(spark, f"{scratch}/in/*", f"{scratch}/cp")
    bucket = spark.range(1).select(F.lit(loan).alias("SK_ID_PREV")).select(staging_stream.loan_bucket(16)).first()[0]
    assert {os.path.basename(os.path.dirname(path)) for path in before ^ files()} == {f"bucket={bucket}"}
    assert _sorted(staging_stream.staged_table(spark, f"{scratch}/cp").collect()) == _sorted(staging.monthly_stage(hist.union(spark.read.parquet(f"{scratch}/in/b"))).collect())


def test_saved_model_scores_a_stream(spark, data_dir, scratch):
    """Scores equal the fitted run's, across a restart, and unknown categories count as missing."""
    apps = tables.read_applications(spark, os.path.join(data_dir, "sf0.001", "application_train.parquet"))
    fitted = model_run.fit_pd(apps)
    want = {r.SK_ID_CURR: r.PD for r in fitted.scored.collect()}
    fitted.scored.unpersist()
    store = TableStore(spark)
    saved_model.save_model(store, fitted)
    model = saved_model.load_model(store)
    halves = apps.where("SK_ID_CURR % 2 = 0"), apps.where("SK_ID_CURR % 2 = 1")
    assert scoring_stream.scored_table(spark, f"{scratch}/cp").count() == 0
    for half, name in zip(halves, "ab", strict=True):
        half.drop("TARGET").repartition(2).write.parquet(f"{scratch}/in/{name}")
        for _ in range(2):  # the second run is a restart with nothing new
            got = scoring_stream.run_scoring_stream(spark, f"{scratch}/in/*", model, f"{scratch}/cp", files_per_batch=1).collect()
    assert len(got) == len(want) and all(abs(r.PD - want[r.SK_ID_CURR]) < 1e-9 and r.SCORE == 300 + (1 - r.PD) * 550 for r in got)
    odd = apps.limit(5)
    both = [model.scores(odd.withColumn("NAME_EDUCATION_TYPE", F.lit(value).cast("string"))).collect() for value in ("made up", None)]
    assert both[0] == both[1]
