"""Defaults of loans over time: spells in default, and survival until the first one.

A loan is followed under its own key, whatever its client. Its rows are dealt by loan once, and a
loan has a bounded number of months, so no task grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provisio import config as C
from provisio.operators.dealing import deal


def default_episodes(history: DataFrame, impaired_dpd: int = C.IMPAIRED_DPD) -> DataFrame:
    """Every unbroken spell of a loan over ``impaired_dpd``, with its highest DPD and the month of its cure.

    A month's DPD is the highest of its rows. Months without a known DPD are skipped, so they don't
    end a spell. ``EPISODE`` counts a loan's spells from 1, and ``CURE_MONTH`` is NULL where the
    record ends in default.
    """
    months = (deal(history.filter(F.col(C.DPD).isNotNull()).select(C.LOAN, C.MONTH, C.DPD), C.LOAN)
              .groupBy(C.LOAN, C.MONTH).agg(F.max(C.DPD).alias("_dpd")))
    order = Window.partitionBy(C.LOAN).orderBy(C.MONTH)
    begins = (F.col("_dpd") > impaired_dpd) & (F.lag("_dpd", 1, 0).over(order) <= impaired_dpd)
    spells = (months.withColumn("_begins", begins.cast("int")).withColumn("_next", F.lead(C.MONTH).over(order))
              .withColumn("EPISODE", F.sum("_begins").over(order).cast("int"))
              .filter(F.col("_dpd") > impaired_dpd))
    return spells.groupBy(C.LOAN, "EPISODE").agg(
        F.min(C.MONTH).alias("START_MONTH"), F.max(C.MONTH).alias("END_MONTH"), F.max("_dpd").alias("PEAK_DPD"),
        F.max_by("_next", C.MONTH).alias("CURE_MONTH"))


def default_survival(history: DataFrame, impaired_dpd: int = C.IMPAIRED_DPD) -> DataFrame:
    """Share of loans not yet over ``impaired_dpd`` by month on book (Kaplan-Meier).

    A loan leaves at its first month over ``impaired_dpd``, or else at its last month. There is one
    row for each month on book at which a loan leaves.
    """
    first_default = F.min(F.when(F.col(C.DPD) > impaired_dpd, F.col(C.MONTH)))
    loans = history.groupBy(C.LOAN).agg(F.min(C.MONTH).alias("_first"), F.max(C.MONTH).alias("_last"), first_default.alias("_default"))
    exits = (loans.groupBy((F.coalesce("_default", "_last") - F.col("_first")).alias("MOB"))
             .agg(F.count(F.lit(1)).alias("_exits"), F.count("_default").alias("DEFAULTS")))
    # At most one row for each month that the history covers, so windows over all of them are cheap.
    later = Window.orderBy("MOB").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("MOB").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rated = (exits.withColumn("AT_RISK", F.sum("_exits").over(later))
             .withColumn("HAZARD", F.col("DEFAULTS") / F.col("AT_RISK")))
    survival = F.aggregate(F.collect_list("HAZARD").over(so_far), F.lit(1.0), lambda share, hazard: share * (1 - hazard))
    return rated.select("MOB", "AT_RISK", "DEFAULTS", "HAZARD", survival.alias("SURVIVAL"))
