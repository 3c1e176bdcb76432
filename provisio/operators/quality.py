"""Input checks: declared keys and basic rules, counted in rows.

Every check is a grouped count or a filter count. Checks against the other
table (history clients without an application) first reduce the history to
one row per client with map-side partial aggregation, so a client owning a
large share of the rows is combined before the shuffle, and the join that
follows is between client-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provisio import config as C
from provisio.operators.dealing import deal


def history_clients(history: DataFrame) -> DataFrame:
    """Per client: distinct loans, rows, first and last month."""
    return history.groupBy(C.CLIENT).agg(
        F.count_distinct(C.LOAN).alias("LOANS"), F.count(F.lit(1)).alias("ROWS"),
        F.min(C.MONTH).alias("FIRST_MONTH"), F.max(C.MONTH).alias("LAST_MONTH"))


def history_without_application(apps: DataFrame, history: DataFrame) -> DataFrame:
    """History clients that have no application (the loss run drops them)."""
    return history_clients(history).join(apps.select(C.CLIENT), C.CLIENT, "left_anti")


def input_validation(spark: SparkSession, apps: DataFrame, history: DataFrame) -> DataFrame:
    """One row per (table, check) with the number of rows breaking the rule."""
    doubles = [f.name for f in apps.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    any_nan = F.lit(False)
    for c in doubles:
        any_nan = any_nan | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    # One row a client first, then one in all: every rule of a key is checked in one pass.
    app_row = (apps.groupBy(C.CLIENT).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_nan).alias("nan"),
        F.count_if(F.col(C.LABEL).isNull() | ~F.col(C.LABEL).isin(0, 1)).alias("label"))
        .agg(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.sum("label"), F.sum("nan")).first())

    # Dealt by loan once, the history stays in place while rows turn into months and months into loans.
    dpd, client = F.col(C.DPD), F.col(C.CLIENT)
    rows = deal(history, C.LOAN).groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_n"))
    months = rows.groupBy(C.LOAN, C.MONTH).agg(
        F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_repeats"), F.sum(F.when(dpd.isNull(), F.col("_n"))).alias("_null"),
        (F.count_if(dpd.isNull()) > 0).cast("int").alias("_some_null"), F.min(dpd).alias("_low"), F.max(dpd).alias("_high"),
        F.min(client).alias("_first"), F.max(client).alias("_last"))
    conflict = (F.col("_low") != F.col("_high")) | ((F.col("_some_null") == 1) & F.col("_low").isNotNull())
    loans = months.groupBy(C.LOAN).agg(
        F.sum("_n").alias("_n"), F.sum("_repeats").alias("_repeats"), F.sum("_null").alias("_null"), F.sum(F.when(conflict, F.col("_n"))).alias("_conflicts"),
        (F.min("_first") != F.max("_last")).alias("_many"))
    loan_row = loans.agg(F.sum("_repeats"), F.sum("_conflicts"), F.sum("_null"), F.sum(F.when(F.col("_many"), F.col("_n")))).first()
    per_client = history.groupBy(C.CLIENT).agg(F.count(F.lit(1)).alias("n"))
    orphan = per_client.join(apps.select(C.CLIENT), C.CLIENT, "left_anti").agg(F.sum("n")).first()[0]

    checks = {"application_train": zip(["duplicate_key", "target_not_binary", "nan_value"], app_row, strict=True),
              "pos_cash_balance": zip(["repeated_row", "conflicting_month", "null_dpd", "loan_many_clients", "orphan_client"], [*loan_row, orphan], strict=True)}
    found = [(table, check, int(count or 0)) for table, rules in checks.items() for check, count in rules]
    return spark.createDataFrame(found, "TABLE_NAME string, CHECK_NAME string, VIOLATIONS bigint")
