"""Losses with PD at the level of observed defaults.

Class weights make the fitted PD rank clients well but far too high. One shift of all log-odds
brings the mean to the long-run default rate, and the survival curve of loans gives the step from
12 months to a loan's whole life.
"""

from __future__ import annotations

from math import inf, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio import config as C
from provisio.operators.defaults import default_survival
from provisio.operators.staging import observed_default_rate
from provisio.plans import ecl_run
from provisio.sources.store import TableStore


def long_run_default_rate(rates: DataFrame) -> float | None:
    """Mean over months of the share of loans in stages 1 and 2 that defaulted within a year."""
    months = rates.filter(F.col("IFRS9_STAGE").isin(1, 2)).groupBy(C.MONTH).agg((F.sum("DEFAULTED") / F.sum("LOANS")).alias("_rate"))
    return months.agg(F.avg("_rate")).first()[0]


def lifetime_factor(survival: DataFrame, months: int = 12) -> float | None:
    """How many times the defaults of the first ``months`` months a loan's whole life has; None without any in these months."""
    early = F.max_by("SURVIVAL", F.when(F.col("MOB") <= months, F.col("MOB")))
    row = survival.agg(F.coalesce(early, F.lit(1.0)).alias("early"), F.max_by("SURVIVAL", "MOB").alias("end")).first()
    return None if row["early"] == 1 else (1 - row["end"]) / (1 - row["early"])


def shifted(pd: Column, shift: float) -> Column:
    """``pd`` with ``shift`` added to its log-odds."""
    return 1 / (1 + F.exp(-(F.ln(pd / (1 - pd)) + F.lit(shift))))


def calibration_shift(scored: DataFrame, rate: float, tolerance: float = 1e-9) -> float:
    """The shift of log-odds that makes the mean PD ``rate``, within ``tolerance`` of it.

    Newton's method on the log-odds of the mean, one aggregate a step; a step that leaves the
    bracket found so far is replaced by its middle.
    """
    low, high, at = -inf, inf, 0.0
    for _ in range(100):
        pd = shifted(F.col("PD"), at)
        mean, slope = scored.agg(F.avg(pd), F.avg(pd * (1 - pd))).first()
        if abs(mean - rate) <= tolerance * rate:
            return at
        low, high = (at, high) if mean < rate else (low, at)
        at += (log(rate / (1 - rate)) - log(mean / (1 - mean))) * mean * (1 - mean) / slope
        if not low < at < high:
            at = (low + high) / 2
    raise ArithmeticError(f"no shift brings the mean PD to {rate}")


def run_calibrated_ecl(spark: SparkSession, applications_path: str, history_path: str, store: TableStore | None = None) -> DataFrame:
    """The full run, then its losses with calibrated PD, written as ``ecl_results_calibrated``.

    ``PD_12M``, ``PD_LIFETIME`` and ``ECL`` are NULL where the history has no default rate between 0
    and 1 or no default in the first year. The rates and the curve are written too, for audit.
    """
    store = store or TableStore(spark)
    results = ecl_run.run_ecl(spark, applications_path, history_path, store).results
    history = store.table("pos_cash_balance")
    rate = long_run_default_rate(store.write(observed_default_rate(history), "observed_default_rate"))
    factor = lifetime_factor(store.write(default_survival(history), "default_survival"))
    year = life = F.lit(None).cast("double")
    if rate is not None and 0 < rate < 1 and factor is not None and not results.isEmpty():
        year = shifted(F.col("PD"), calibration_shift(results, rate))
        life = F.least(F.lit(1.0), F.col("PD_12M") * factor)
    horizon = F.when(F.col("IFRS9_STAGE") == 1, F.col("PD_12M")).otherwise(F.col("PD_LIFETIME"))
    calibrated = (results.withColumn("PD_12M", year).withColumn("PD_LIFETIME", life)
                  .withColumn("ECL", horizon * F.col("LGD") * F.col("EAD")))
    return store.write(calibrated.select(C.CLIENT, "PD", "PD_12M", "PD_LIFETIME", "LGD", "EAD", "ECL", "IFRS9_STAGE"), "ecl_results_calibrated")
