"""Disbursement cohorts and the vintage table.

A loan's cohort is its first observed month, per (loan, client) pair. Every
history row is paired with each cohort row of its loan, so a loan seen under
two client ids contributes twice. Instead of joining the history to its own
cohort aggregate (two shuffles of the history and a sort-merge join), the
history is hash-partitioned on the loan once; a window per (loan, client)
finds each pair's first month and a window per loan gathers the loan's
distinct (client, first month) pairs, which every row then expands into its
pairings. A loan has few client ids, so the expansion is bounded, and the
group-by on (cohort, months on book) that follows combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import round_half_up
from provisio.operators.dealing import deal


def loan_cohort(history: DataFrame) -> DataFrame:
    """First observed month of every (loan, client) pair."""
    return (history.groupBy(C.LOAN, C.CLIENT)
            .agg(F.min(C.MONTH).alias("DISBURSEMENT_MONTH")))


def _pairs(history: DataFrame) -> DataFrame:
    h = deal(history.select(C.LOAN, C.CLIENT, C.MONTH, C.DPD), C.LOAN)
    first = F.min(C.MONTH).over(Window.partitionBy(C.LOAN, C.CLIENT))
    h = h.withColumn("_first", first)
    cohorts = F.collect_set(F.struct(F.col(C.CLIENT).alias("c"), F.col("_first").alias("m"))).over(
        Window.partitionBy(C.LOAN))
    paired = h.withColumn("_cohorts", cohorts).select(C.LOAN, C.MONTH, C.DPD, F.explode("_cohorts").alias("_p"))
    return paired.select(C.LOAN, C.DPD, F.col("_p.m").alias("COHORT"),
                         (F.col(C.MONTH) - F.col("_p.m")).alias("MOB"))


def _finish(grouped: DataFrame) -> DataFrame:
    rate = round_half_up(F.try_divide(F.lit(100.0) * F.col("DEFAULT_COUNT"), F.col("TOTAL_LOANS")), 2)
    return (grouped.select("COHORT", "MOB", F.col("TOTAL_LOANS").cast("bigint"), "DEFAULT_COUNT",
                           rate.alias("DEFAULT_RATE_PCT"))
            .orderBy("COHORT", "MOB"))


def vintage(history: DataFrame, impaired_dpd: int = C.IMPAIRED_DPD) -> DataFrame:
    """Per (cohort, months on book): loans observed, rows over ``impaired_dpd``, rate in percent.

    The rate is point-in-time per month on book (not cumulative) and may
    exceed 100 because rows are counted against distinct loans.
    """
    g = _pairs(history).groupBy("COHORT", "MOB").agg(
        F.count_distinct(C.LOAN).alias("TOTAL_LOANS"),
        F.count_if(F.col(C.DPD) > impaired_dpd).alias("DEFAULT_COUNT"))
    return _finish(g)


def approx_vintage(history: DataFrame, impaired_dpd: int = C.IMPAIRED_DPD, lg_k: int = 14) -> DataFrame:
    """The vintage table with loan counts from HyperLogLog sketches of ``2**lg_k`` registers.

    Distinct counting is the expensive part of the vintage table; a sketch per
    group merges map-side and keeps memory per group fixed. Small groups are
    counted exactly; the relative error of large ones is about 0.8%. ``DEFAULT_COUNT``
    stays exact.
    """
    g = _pairs(history).groupBy("COHORT", "MOB").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(C.LOAN, lg_k)).alias("TOTAL_LOANS"),
        F.count_if(F.col(C.DPD) > impaired_dpd).alias("DEFAULT_COUNT"))
    return _finish(g)


def cumulative_vintage(history: DataFrame, impaired_dpd: int = C.IMPAIRED_DPD) -> DataFrame:
    """Per cohort and month on book: the share of the cohort's loans ever over ``impaired_dpd`` so far.

    A loan's cohort is its first month under any client. All months on book that a loan of the
    cohort reaches are present, and cured or ended loans stay in. The history is reduced to a row
    per loan, then to a row per cohort and month of first default.
    """
    loans = history.groupBy(C.LOAN).agg(
        F.min(C.MONTH).alias("COHORT"), F.max(C.MONTH).alias("_last"),
        F.min(F.when(F.col(C.DPD) > impaired_dpd, F.col(C.MONTH))).alias("_default"))
    counts = loans.groupBy("COHORT", (F.col("_default") - F.col("COHORT")).alias("_mob")).agg(
        F.count(F.lit(1)).alias("_loans"), F.max(F.col("_last") - F.col("COHORT")).alias("_reach"))
    # A cohort has at most one entry per month of the history.
    cohorts = counts.groupBy("COHORT").agg(
        F.sum("_loans").alias("COHORT_LOANS"), F.max("_reach").alias("_reach"),
        F.collect_list(F.struct("_mob", "_loans")).alias("_defaults"))
    months = cohorts.withColumn("MOB", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_reach"))))
    so_far = F.aggregate("_defaults", F.lit(0).cast("bigint"),
                         lambda total, d: total + F.when(d["_mob"] <= F.col("MOB"), d["_loans"]).otherwise(0))
    return (months.select("COHORT", "MOB", "COHORT_LOANS", so_far.alias("CUM_DEFAULTS"))
            .withColumn("CUM_DEFAULT_RATE_PCT", F.lit(100.0) * F.col("CUM_DEFAULTS") / F.col("COHORT_LOANS"))
            .orderBy("COHORT", "MOB"))
