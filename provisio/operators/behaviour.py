"""Repayment behaviour of applicants as model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio import config as C
from provisio.operators.dealing import deal

BEHAVIOUR = ("HAS_HISTORY", "NUM_LOANS", "LOAN_MONTHS", "MAX_DPD", "MAX_DPD_12M", "ARREARS_SHARE")


def with_behaviour(apps: DataFrame, history: DataFrame, recent_months: int = 12, watch_dpd: int = C.WATCH_DPD_LOW) -> DataFrame:
    """``apps`` with the columns ``BEHAVIOUR``, which summarise the history rows of each client.

    A loan's month counts once, with its highest DPD. ``MAX_DPD_12M`` covers the last
    ``recent_months`` months up to 0, and ``ARREARS_SHARE`` is the share of months with a DPD of
    ``watch_dpd`` or more. Clients without history have 0 throughout. Rows are reduced to months,
    loans and clients in turn, so a client with very many rows is combined before the last shuffle.
    """
    months = (deal(history.select(C.CLIENT, C.LOAN, C.MONTH, C.DPD), C.LOAN)
              .groupBy(C.CLIENT, C.LOAN, C.MONTH).agg(F.max(C.DPD).alias("_dpd")))
    recent = F.when(F.col(C.MONTH).between(1 - recent_months, 0), F.col("_dpd"))
    loans = months.groupBy(C.CLIENT, C.LOAN).agg(
        F.count(F.lit(1)).alias("_months"), F.max("_dpd").alias("_max"), F.max(recent).alias("_recent"),
        F.count_if(F.col("_dpd") >= watch_dpd).alias("_arrears"))
    clients = loans.groupBy(C.CLIENT).agg(
        F.lit(1).alias("HAS_HISTORY"), F.count(F.lit(1)).alias("NUM_LOANS"), F.sum("_months").alias("LOAN_MONTHS"),
        F.max("_max").alias("MAX_DPD"), F.max("_recent").alias("MAX_DPD_12M"), (F.sum("_arrears") / F.sum("_months")).alias("ARREARS_SHARE"))
    return apps.join(clients, C.CLIENT, "left").select(*[F.col(c) for c in apps.columns], *[F.coalesce(c, F.lit(0)).alias(c) for c in BEHAVIOUR])


def behavioural_features(apps: DataFrame, history: DataFrame) -> DataFrame:
    """The behaviour of each applicant, one row per application."""
    return with_behaviour(apps.select(C.CLIENT), history)
