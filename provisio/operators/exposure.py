"""Exposure, loss given default and exposure at default per application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import lgd_from_flag, round_half_up, safe_divide
from provisio.operators.quantiles import exact_medians


def exposure(apps: DataFrame) -> DataFrame:
    """The exposure view: raw EAD, LGD, age, years employed and credit-to-income.

    Nothing is imputed or clamped: a NULL credit stays NULL and the 365243
    not-employed sentinel gives a negative number of years. The ratio is NULL
    when income is 0 or missing.
    """
    return apps.select(
        C.CLIENT,
        F.col("AMT_CREDIT").alias("EAD"),
        lgd_from_flag().alias("LGD"),
        round_half_up(-F.col("DAYS_BIRTH") / F.lit(C.DAYS_PER_YEAR), 1).alias("AGE"),
        round_half_up(-F.col("DAYS_EMPLOYED") / F.lit(C.DAYS_PER_YEAR), 1).alias("YEARS_EMPLOYED"),
        "AMT_INCOME_TOTAL",
        round_half_up(safe_divide("AMT_CREDIT", "AMT_INCOME_TOTAL"), 2).alias("CREDIT_INCOME_RATIO"),
    )


def lgd(apps: DataFrame, **rates) -> DataFrame:
    """LGD per application from the real-estate flag (exact 'Y' is secured)."""
    return apps.select(C.CLIENT, C.REALTY_FLAG, lgd_from_flag(**rates).alias("LGD"))


def ead(apps: DataFrame, median_credit: float | None = None) -> DataFrame:
    """EAD = credit amount, a missing amount filled with the exact median credit."""
    if median_credit is None:
        median_credit = exact_medians(apps, ["AMT_CREDIT"])["AMT_CREDIT"]
    return apps.select(C.CLIENT, F.coalesce(F.col("AMT_CREDIT"), F.lit(median_credit)).cast("double").alias("EAD"))
