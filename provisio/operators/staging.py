"""IFRS 9 staging of the repayment history.

``monthly_stage`` stages every loan-month; ``client_stage`` rolls each loan's
last observed month up to its client. The per-loan windows share one
exchange (hash partitioning on the loan key, in parts of a bounded number of
rows) and one sort; a loan's rows are bounded by its months on book, so neither
a window partition nor a task grows with the table.
Client roll-ups are aggregations with map-side partial aggregation, so a client
owning a large share of all rows (a bulk or test account) is combined before
the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import stage_from_dpd
from provisio.operators.dealing import deal

STAGED_COLUMNS = ["SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD", "SK_DPD_PREV_MONTH",
                  "IFRS9_STAGE", "LATEST_MONTH"]


def _loan_order(loan: list[str]) -> Window:
    # Rows of one loan in month order; duplicate months are ordered by DPD
    # (NULL first) and then client, so the previous-row chain is repeatable.
    return Window.partitionBy(*loan).orderBy(
        F.col(C.MONTH).asc(), F.col(C.DPD).asc_nulls_first(), F.col(C.CLIENT).asc())


def staged_rows(history: DataFrame, with_previous_stage: bool = False, version: str | None = None, **rules) -> DataFrame:
    """Every history row with its previous DPD, stage and the loan's latest month.

    ``SK_DPD_PREV_MONTH`` is the previous row's DPD in loan order (NULL if that
    value is NULL, 0 on a loan's first row); missing months are skipped, not
    filled. With ``with_previous_stage`` the previous row's stage is added as
    ``PREV_STAGE`` (NULL on a loan's first row) for migration counts. Each value
    of the column ``version`` is a history of its own, and the column is kept; such rows are
    expected to be dealt by loan already.
    """
    kept = [version] if version else []
    loan = [C.LOAN, *kept]
    w = _loan_order(loan)
    prev = F.lag(C.DPD, 1, 0).over(w)
    rows = history.select(C.CLIENT, C.LOAN, C.MONTH, C.DPD, *kept)
    df = (rows if version else deal(rows, C.LOAN)).withColumn("SK_DPD_PREV_MONTH", prev)
    df = df.withColumn("IFRS9_STAGE", stage_from_dpd(F.col(C.DPD), F.col("SK_DPD_PREV_MONTH"), **rules))
    df = df.withColumn("LATEST_MONTH", F.max(C.MONTH).over(Window.partitionBy(*loan)))
    cols = [*STAGED_COLUMNS, *kept]
    if with_previous_stage:
        df = df.withColumn("PREV_STAGE", F.lag("IFRS9_STAGE", 1).over(w))
        cols.append("PREV_STAGE")
    return df.select(*cols)


def monthly_stage(history: DataFrame, **rules) -> DataFrame:
    """Stage of every loan-month (one row per history row, repeats included)."""
    return staged_rows(history, **rules)


def client_stage(staged: DataFrame) -> DataFrame:
    """Each client's current stage over the last observed month of each loan.

    Keeps the rows at the loan's own latest month (however old, all ties), then
    per client: worst stage, highest DPD (NULLs ignored) and distinct loans.
    """
    return (staged.filter(F.col(C.MONTH) == F.col("LATEST_MONTH"))
            .groupBy(C.CLIENT)
            .agg(F.max("IFRS9_STAGE").cast("int").alias("CURRENT_STAGE"),
                 F.max(C.DPD).alias("MAX_DPD"),
                 F.count_distinct(C.LOAN).alias("NUM_LOANS")))


def client_stage_from_history(history: DataFrame, **rules) -> DataFrame:
    return client_stage(monthly_stage(history, **rules))


def stage_as_of(history: DataFrame, as_of: int = -6, **rules) -> DataFrame:
    """Client stages as they stood at reporting month ``as_of``.

    Only rows up to ``as_of`` are staged, so the previous-DPD chain and the
    latest month are those known at that date; the month filter reaches the
    Parquet scan.
    """
    past = history.filter(F.col(C.MONTH) <= F.lit(as_of))
    out = client_stage(monthly_stage(past, **rules))
    return out.select(C.CLIENT, F.lit(as_of).cast("bigint").alias("AS_OF"),
                      "CURRENT_STAGE", "MAX_DPD", "NUM_LOANS")


def stage_as_of_series(history: DataFrame, first: int = -12, last: int = 0, **rules) -> DataFrame:
    """``stage_as_of`` for every reporting month from ``first`` to ``last``, staging the history once.

    A row's previous DPD and stage don't depend on later rows, so only a loan's latest month
    changes with the reporting month: a month is the latest until the loan's next one.
    """
    later = Window.partitionBy(C.LOAN).orderBy(C.MONTH).rangeBetween(1, Window.unboundedFollowing)
    begin = F.greatest(F.col(C.MONTH), F.lit(first).cast("bigint"))
    end = F.least(F.min(C.MONTH).over(later) - 1, F.lit(last).cast("bigint"))
    latest = monthly_stage(history, **rules).withColumn("_begin", begin).withColumn("_end", end).filter("_begin <= _end")
    return (latest.withColumn("AS_OF", F.explode(F.sequence("_begin", "_end")))
            .groupBy(C.CLIENT, "AS_OF")
            .agg(F.max("IFRS9_STAGE").cast("int").alias("CURRENT_STAGE"), F.max(C.DPD).alias("MAX_DPD"),
                 F.count_distinct(C.LOAN).alias("NUM_LOANS")))


def observed_default_rate(history: DataFrame, months: int = 12, last: int = 0,
                          impaired_dpd: int = C.IMPAIRED_DPD, **rules) -> DataFrame:
    """Per month and stage: loans, and those over ``impaired_dpd`` within the next ``months`` months.

    Covers the months that have so many after them up to ``last``. A loan counts once a month, in
    its highest stage there; one without later rows counts as not defaulted.
    """
    loans = monthly_stage(history, **rules).groupBy(C.LOAN, C.MONTH).agg(
        F.max("IFRS9_STAGE").cast("int").alias("IFRS9_STAGE"), F.max(C.DPD).alias("_dpd"))
    ahead = F.max("_dpd").over(Window.partitionBy(C.LOAN).orderBy(C.MONTH).rangeBetween(1, months))
    counted = loans.withColumn("_ahead", ahead).filter(F.col(C.MONTH) <= last - months).groupBy(C.MONTH, "IFRS9_STAGE").agg(
        F.count(F.lit(1)).alias("LOANS"), F.count_if(F.col("_ahead") > impaired_dpd).alias("DEFAULTED"))
    return counted.withColumn("DEFAULT_RATE_PCT", F.lit(100.0) * F.col("DEFAULTED") / F.col("LOANS"))


def stage_migration(history: DataFrame, **rules) -> DataFrame:
    """Counts of loan rows moving from one stage to another, per month.

    A pair is a row and the previous row of its loan (in staging order); it is
    counted at the later row's month, across missing months too.
    """
    staged = staged_rows(history, with_previous_stage=True, **rules)
    return (staged.filter(F.col("PREV_STAGE").isNotNull())
            .groupBy(C.MONTH, F.col("PREV_STAGE").cast("int").alias("FROM_STAGE"),
                     F.col("IFRS9_STAGE").alias("TO_STAGE"))
            .agg(F.count(F.lit(1)).alias("TRANSITIONS")))


def stage_trend(staged: DataFrame) -> DataFrame:
    """Loans, rows and highest DPD in each stage for every month."""
    return (staged.groupBy(C.MONTH, "IFRS9_STAGE")
            .agg(F.count_distinct(C.LOAN).alias("LOANS"),
                 F.count(F.lit(1)).alias("ROWS"),
                 F.max(C.DPD).alias("MAX_DPD")))
