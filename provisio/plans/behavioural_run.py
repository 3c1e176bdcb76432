"""The PD model with repayment behaviour beside the application data, compared with the one without."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import scorecard_points
from provisio.operators.behaviour import BEHAVIOUR, with_behaviour
from provisio.plans import model_run
from provisio.sources.store import TableStore


def run_behavioural_pd(spark: SparkSession, apps: DataFrame, history: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Fit both models on the same split; return PD and score of each application by the one with behaviour.

    Writes the model's applications as ``application_behaviour``, the scores as ``behavioural_pd`` and
    the metrics of both models as ``behavioural_comparison``.
    """
    store = store or TableStore(spark)
    # The fit reads its inputs several times, so the history is summarised once.
    inputs = store.write(with_behaviour(apps, history), "application_behaviour")
    plain = model_run.fit_pd(inputs)
    metrics = model_run.validation_metrics(plain.scored).withColumn("MODEL", F.lit("application"))
    plain.scored.unpersist()
    fitted = model_run.fit_pd(inputs, extra=BEHAVIOUR)
    metrics = metrics.unionByName(model_run.validation_metrics(fitted.scored).withColumn("MODEL", F.lit("application and behaviour")))
    store.write(metrics.select("MODEL", "AUC", "GINI", "BRIER", "PSI"), "behavioural_comparison")
    written = store.write(fitted.scored.select(C.CLIENT, "IS_TEST", "PD", scorecard_points("PD").alias("SCORE")), "behavioural_pd")
    fitted.scored.unpersist()
    return written
