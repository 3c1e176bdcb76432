"""Expected credit loss per client.

Both inputs of the stage join hold one row per client (history is reduced to
clients before the join), so the join shuffles client-sized tables and a
client with a huge history costs no more than any other here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import ecl, lgd_from_flag, scorecard_points, stage_from_pd
from provisio.operators.quantiles import exact_medians

RESULT_COLUMNS = ["SK_ID_CURR", "PD", "LGD", "EAD", "ECL", "SCORE", "IFRS9_STAGE"]


def stage_from_history(apps: DataFrame, client_stages: DataFrame) -> DataFrame:
    """Each application's current stage from history; 1 (and HAS_HISTORY false) without any."""
    s = client_stages.select(C.CLIENT, "CURRENT_STAGE", F.lit(True).alias("_has"))
    return (apps.select(C.CLIENT).join(s, C.CLIENT, "left")
            .select(C.CLIENT, F.coalesce(F.col("CURRENT_STAGE"), F.lit(1)).cast("int").alias("CURRENT_STAGE"),
                    F.coalesce(F.col("_has"), F.lit(False)).alias("HAS_HISTORY")))


def stages_from_pd(scored: DataFrame, **thresholds) -> DataFrame:
    """Stage from PD alone, for portfolios without repayment history."""
    return scored.select(C.CLIENT, "PD", stage_from_pd(F.col("PD"), **thresholds).alias("CURRENT_STAGE"))


def horizon_pds(scored: DataFrame, divisor: float = C.HORIZON_DIVISOR) -> DataFrame:
    """12-month PD (PD / divisor) and lifetime PD."""
    return scored.select(C.CLIENT, (F.col("PD") / F.lit(divisor)).alias("PD_12M"), F.col("PD").alias("PD_LIFETIME"))


def scorecard(scored: DataFrame) -> DataFrame:
    return scored.select(C.CLIENT, "PD", scorecard_points(F.col("PD")).alias("SCORE"))


def ecl_results(scored: DataFrame, client_stages: DataFrame | None,
                median_credit: float | None = None) -> DataFrame:
    """The results table: PD, LGD, EAD, ECL, SCORE and stage per application.

    ``scored`` holds SK_ID_CURR, PD, FLAG_OWN_REALTY and AMT_CREDIT of every application. With ``client_stages`` (SK_ID_CURR,
    CURRENT_STAGE) the stage comes from history and is 1 for clients without
    any; with None it comes from PD. EAD is the credit amount with missing
    amounts set to the exact median credit.
    """
    if median_credit is None:
        median_credit = exact_medians(scored, ["AMT_CREDIT"])["AMT_CREDIT"]
    base = scored.select(C.CLIENT, "PD", C.REALTY_FLAG, "AMT_CREDIT")
    if client_stages is None:
        staged = base.withColumn("IFRS9_STAGE", stage_from_pd(F.col("PD")))
    else:
        s = client_stages.select(C.CLIENT, "CURRENT_STAGE")
        staged = base.join(s, C.CLIENT, "left").withColumn(
            "IFRS9_STAGE", F.coalesce(F.col("CURRENT_STAGE"), F.lit(1)).cast("int"))
    out = (staged
           .withColumn("LGD", lgd_from_flag())
           .withColumn("EAD", F.coalesce(F.col("AMT_CREDIT"), F.lit(median_credit)).cast("double")))
    out = out.withColumn("ECL", ecl("PD", "LGD", "EAD", "IFRS9_STAGE")).withColumn(
        "SCORE", scorecard_points(F.col("PD")))
    return out.select(F.col(C.CLIENT).cast("bigint").alias(C.CLIENT), F.col("PD").cast("double").alias("PD"),
                      "LGD", "EAD", F.col("ECL").cast("double").alias("ECL"), "SCORE",
                      F.col("IFRS9_STAGE").cast("int").alias("IFRS9_STAGE"))
