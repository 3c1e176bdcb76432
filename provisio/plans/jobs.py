"""One job per published result, each reading its input tables from a folder.

Every job takes (spark, folder), where the folder holds the inputs as
``application_train.parquet``, ``pos_cash_balance.parquet``,
``pos_cash_feed.parquet`` and ``stress_scenarios.parquet``, and returns a
lazy DataFrame (jobs that write tables return what they wrote).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from provisio import config as C
from provisio.operators import exposure as exposure_ops
from provisio.operators import feed as feed_ops
from provisio.operators import behaviour, defaults, evidence, restatement
from provisio.operators import features, loss, quality, reports, staging, vintage as vintage_ops
from provisio.operators import split, validation
from provisio.plans import behavioural_run, calibrated_run, ecl_run, model_run, month_end, refresh, saved_model
from provisio.sources import tables
from provisio.sources.store import TableStore


def _apps(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_applications(spark, tables.table_path(folder, "application_train"))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_history(spark, tables.table_path(folder, "pos_cash_balance"))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_feed(spark, tables.table_path(folder, "pos_cash_feed"))


# Datamart -----------------------------------------------------------------

def monthly_stage(spark: SparkSession, folder: str) -> DataFrame:
    """IFRS 9 stage of every loan-month of the history."""
    return staging.monthly_stage(_history(spark, folder))


def client_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Current stage, highest arrears and loan count per history client."""
    return staging.client_stage(staging.monthly_stage(_history(spark, folder)))


def loan_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return vintage_ops.loan_cohort(_history(spark, folder))


def vintage(spark: SparkSession, folder: str) -> DataFrame:
    return vintage_ops.vintage(_history(spark, folder))


def approx_vintage_loans(spark: SparkSession, folder: str) -> DataFrame:
    return vintage_ops.approx_vintage(_history(spark, folder))


def exposure(spark: SparkSession, folder: str) -> DataFrame:
    return exposure_ops.exposure(_apps(spark, folder))


def stage_migration(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_migration(_history(spark, folder))


def stage_trend(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_trend(staging.monthly_stage(_history(spark, folder)))


def stage_as_of(spark: SparkSession, folder: str, as_of: int = -6) -> DataFrame:
    """Client stages as known at reporting month ``as_of`` (default six months back)."""
    return staging.stage_as_of(_history(spark, folder), as_of)


def stage_as_of_series(spark: SparkSession, folder: str) -> DataFrame:
    """Client stages as known at each of the last thirteen reporting months."""
    return staging.stage_as_of_series(_history(spark, folder))


def observed_default_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How many loans of each month and stage went over 90 days past due within a year."""
    return staging.observed_default_rate(_history(spark, folder))


def cumulative_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each cohort's loans that ever defaulted, by month on book."""
    return vintage_ops.cumulative_vintage(_history(spark, folder))


def default_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell of a loan over 90 days past due, with its peak and its cure."""
    return defaults.default_episodes(_history(spark, folder))


def default_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans not yet in default, by month on book."""
    return defaults.default_survival(_history(spark, folder)).orderBy("MOB")


def history_without_application(spark: SparkSession, folder: str) -> DataFrame:
    return quality.history_without_application(_apps(spark, folder), _history(spark, folder))


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations of the inputs as delivered (NaN still NaN, nothing conformed away)."""
    raw = {t: spark.read.parquet(tables.table_path(folder, t)) for t in ("application_train", "pos_cash_balance")}
    return quality.input_validation(spark, raw["application_train"], raw["pos_cash_balance"])


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    apps, history = (spark.read.parquet(tables.table_path(folder, t)) for t in ("application_train", "pos_cash_balance"))
    return reports.input_profile(spark, apps, history)


def datamart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four datamart views and report their row counts."""
    return refresh.datamart_refresh(TableStore(spark), _apps(spark, folder), _history(spark, folder))


# Features -------------------------------------------------------------------

def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return features.impute_median(_apps(spark, folder))


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    return features.impute_median(_apps(spark, folder), exact=False)


def derived_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.derived_features(features.impute_median(_apps(spark, folder)))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return features.one_hot_long(_apps(spark, folder))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs in long form: one row per application and input, in model order."""
    apps = _apps(spark, folder)
    spec = features.learn_spec(apps)
    wide = features.feature_frame(apps, spec)
    return features.to_long(wide, spec).select(C.CLIENT, C.LABEL, "FEATURE_INDEX", "FEATURE", "VALUE")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    apps = _apps(spark, folder)
    return reports.class_distribution(apps, len(set(features.input_names(features.learn_levels(apps)))))


def information_value(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of evidence per bin and information value of every raw model input."""
    return evidence.information_value(_apps(spark, folder)).orderBy("INPUT", "BIN")


def behavioural_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each applicant's repayment history as model inputs."""
    return behaviour.behavioural_features(_apps(spark, folder), _history(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return split.stratified_split(_apps(spark, folder).select(C.CLIENT, C.LABEL))


# Loss ---------------------------------------------------------------------

def lgd(spark: SparkSession, folder: str) -> DataFrame:
    return exposure_ops.lgd(_apps(spark, folder))


def ead(spark: SparkSession, folder: str) -> DataFrame:
    return exposure_ops.ead(_apps(spark, folder))


def stage_from_history(spark: SparkSession, folder: str) -> DataFrame:
    hist = _history(spark, folder)
    return loss.stage_from_history(_apps(spark, folder), staging.client_stage(staging.monthly_stage(hist)))


def pd_model_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on a stratified split and report hold-out AUC, Gini, Brier and PSI."""
    fitted = model_run.fit_pd(_apps(spark, folder))
    metrics = model_run.validation_metrics(fitted.scored)
    fitted.scored.unpersist()
    return metrics


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and scaling of the PD model, for audit."""
    fitted = model_run.fit_pd(_apps(spark, folder))
    fitted.scored.unpersist()
    return model_run.coefficients(spark, fitted)


def _from_fit(spark: SparkSession, folder: str, name: str, compute: Callable[[DataFrame], DataFrame], *order: str) -> DataFrame:
    """Fit the model, write what ``compute`` makes of all scores as table ``name``, and release the scores."""
    fitted = model_run.fit_pd(_apps(spark, folder))
    written = TableStore(spark).write(compute(fitted.scored), name)
    fitted.scored.unpersist()
    return written.orderBy(*order)


def fitted_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve of the fitted PD on the test part."""
    return _from_fit(spark, folder, "fitted_roc_curve", lambda scored: validation.roc_curve(scored.filter("IS_TEST")), "FPR", "TPR")


def fitted_pd_density(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram density of the fitted PD per label, over all applications."""
    return _from_fit(spark, folder, "fitted_pd_density", validation.pd_density, C.LABEL, "BIN")


def pd_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted PD against the default rate observed on the test part."""
    return _from_fit(spark, folder, "pd_calibration", lambda scored: validation.calibration(scored.filter("IS_TEST")), "BIN")


def _full_run(spark: SparkSession, folder: str) -> ecl_run.RunOutputs:
    return ecl_run.run_ecl(spark, tables.table_path(folder, "application_train"), tables.table_path(folder, "pos_cash_balance"))


def ecl_run_key_results(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure, loss, coverage and validation metrics of the full run, in one row."""
    return _full_run(spark, folder).key_results


def ecl_by_band_and_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded exposure and loss of the full run by score band and stage."""
    return reports.loss_by_band_and_stage(_full_run(spark, folder).results)


def behavioural_pd_run(spark: SparkSession, folder: str) -> DataFrame:
    """PD and score from a model that also knows the repayment history."""
    return behavioural_run.run_behavioural_pd(spark, _apps(spark, folder), _history(spark, folder))


def calibrated_ecl_run(spark: SparkSession, folder: str) -> DataFrame:
    """Losses of the full run with PD calibrated to observed defaults."""
    return calibrated_run.run_calibrated_ecl(spark, tables.table_path(folder, "application_train"), tables.table_path(folder, "pos_cash_balance"))


def ecl_run_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """The full run with history; returns the written results table."""
    return _full_run(spark, folder).results


def application_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the model, then score the applications as a stream with what was saved."""
    from provisio.streaming.scoring_stream import run_scoring_stream
    from provisio.streaming.staging_stream import stream_path
    store = TableStore(spark)
    fitted = model_run.fit_pd(_apps(spark, folder))
    fitted.scored.unpersist()
    saved_model.save_model(store, fitted)
    return run_scoring_stream(spark, stream_path(folder, "application_train"), saved_model.load_model(store))


# Feed -----------------------------------------------------------------------

def feed_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered feed into the history and write the merged history table."""
    merged = feed_ops.merge_feed(_history(spark, folder), _feed(spark, folder))
    return TableStore(spark).write(merged, "pos_cash_balance_merged")


def stage_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose stage each month's deliveries changed."""
    return restatement.stage_restatements(_history(spark, folder), _feed(spark, folder))


def month_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed, restage, recompute losses and report their movement between stages."""
    return month_end.run_month_end(spark, tables.table_path(folder, "application_train"),
                                   tables.table_path(folder, "pos_cash_balance"), _feed(spark, folder))


def restage_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Client stages on the merged history (writes the merged and restaged tables)."""
    store = TableStore(spark)
    merged = store.write(feed_ops.merge_feed(_history(spark, folder), _feed(spark, folder)), "pos_cash_balance_merged")
    return store.write(staging.client_stage(staging.monthly_stage(merged)), "client_stage_merged")


def feed_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feed delivery counts, maintained by a checkpointed stream over the feed files."""
    from provisio.streaming.feed_stream import run_feed_arrivals
    from provisio.streaming.staging_stream import stream_path
    return run_feed_arrivals(spark, stream_path(folder, "pos_cash_feed"))


def streaming_client_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Client stages maintained by a checkpointed stream over the history files."""
    from provisio.streaming.staging_stream import run_client_stage_stream
    return run_client_stage_stream(spark, folder)


def streaming_monthly_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Staged loan-months maintained by a checkpointed stream over the history files."""
    from provisio.streaming.staging_stream import run_monthly_stage_stream
    return run_monthly_stage_stream(spark, folder)
