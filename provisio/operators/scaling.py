"""Standardisation of model inputs and balanced class weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provisio import config as C

# Spark compiles an aggregation only up to 100 fields (spark.sql.codegen.maxFields); a mean and a
# deviation keep five. Beyond that it takes many times as long.
PASS_COLUMNS = 20


@dataclass(frozen=True)
class Standardizer:
    """Per-column mean and population standard deviation (0 replaced by 1)."""
    columns: list
    means: list
    scales: list

    def transform(self, df: DataFrame, keep=None) -> DataFrame:
        keep = [c for c in df.columns if c not in set(self.columns)] if keep is None else list(keep)
        return df.select(*keep, *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(c)
                                  for c, m, s in zip(self.columns, self.means, self.scales)])


def fit_standardizer(train: DataFrame, columns: list) -> Standardizer:
    """Learn mean and population deviation of each column, ``PASS_COLUMNS`` columns in one aggregate pass."""
    means, scales = [], []
    for at in range(0, len(columns), PASS_COLUMNS):
        some = columns[at:at + PASS_COLUMNS]
        row = train.agg(*[F.avg(c) for c in some], *[F.stddev_pop(c) for c in some]).first()
        means += row[:len(some)]
        scales += [s or 1.0 for s in row[len(some):]]
    return Standardizer(list(columns), means, scales)


def class_weights(train: DataFrame, label: str = C.LABEL, classes: int = 2) -> DataFrame:
    """Balanced weights n_train / (classes · rows of the class), one row per label value.

    ``classes`` is how many values the label can have, also where some are
    absent. Weighted this way every class carries the same total weight.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("ROWS"))
    return counts.select(
        F.col(label).alias(label), "ROWS", (F.sum("ROWS").over(_all()) / (F.lit(classes) * F.col("ROWS"))).alias("WEIGHT"))


def _all() -> Window:
    # The table has one row per label value, so a global window is cheap.
    return Window.partitionBy(F.lit(0))


def class_weight_map(train: DataFrame, label: str = C.LABEL) -> dict:
    """{label value: weight} for building a weight column without a join."""
    return {r[label]: r["WEIGHT"] for r in class_weights(train, label).collect()}
