"""Weight of evidence and information value of the raw model inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import clean_double

_RANGES = 32


def information_value(apps: DataFrame, numeric=C.NUMERIC_FEATURES, categorical=C.CATEGORICAL_FEATURES, bins: int = 10,
                      zero_share: float = C.PSI_ZERO_SHARE) -> DataFrame:
    """Defaults, weight of evidence and information value for each bin of each input.

    A number's bin follows from the share of values below it, so equal values share a bin; each
    category level, in code point order, is a bin, and bin 0 holds missing values. A class share of
    0 counts as ``zero_share``. ``WOE`` and ``IV`` are NULL if either class is empty.
    """
    binned = _number_bins(apps, list(numeric), bins).unionByName(_level_bins(apps, list(categorical)))
    of_input = Window.partitionBy("INPUT")

    def share(column: str) -> Column:
        part = F.try_divide(F.col(column).cast("double"), F.sum(column).over(of_input))
        return F.when(part == 0, F.lit(zero_share)).otherwise(part)

    return (binned.withColumns({"_b": share("DEFAULTS"), "_g": share("NON_DEFAULTS")})
            .withColumn("WOE", F.ln(F.col("_g") / F.col("_b")))
            .withColumn("IV", F.sum((F.col("_g") - F.col("_b")) * F.col("WOE")).over(of_input)).drop("_b", "_g"))


def _classes() -> list[Column]:
    default = F.col(C.LABEL) == 1
    return [F.count_if(default).alias("DEFAULTS"), F.count_if(~F.coalesce(default, F.lit(False))).alias("NON_DEFAULTS")]


def _cuts_below(value: Column, cuts: list[float], first: int = 0) -> Column:
    """``first`` and how many of the sorted ``cuts`` are below ``value``, by binary search."""
    if not cuts:
        return F.lit(first)
    at = len(cuts) // 2
    return F.when(value <= cuts[at], _cuts_below(value, cuts[:at], first)).otherwise(_cuts_below(value, cuts[at + 1:], first + at + 1))


def _number_bins(apps: DataFrame, columns: list[str], bins: int) -> DataFrame:
    """Bins of numbers by exact rank.

    Distinct values are counted first, in up to ``_RANGES`` ranges of about equal row counts a
    column. Ranks are running counts within a range after the totals of the ranges before it.
    """
    steps = [i / _RANGES for i in range(1, _RANGES)]
    edges = apps.agg(*[F.percentile_approx(clean_double(c), F.lit(steps), 10 * _RANGES).alias(c) for c in columns]).first()

    items = [F.struct(F.lit(c).alias("INPUT"), clean_double(c).alias("_value")) for c in columns]
    known = F.col("_value").isNotNull()
    ranges = F.coalesce(*[F.when(known & (F.col("INPUT") == c), _cuts_below(F.col("_value"), sorted(set(edges[c] or [])))) for c in columns])
    counted = (apps.select(C.LABEL, F.inline(F.array(*items))).groupBy("INPUT", "_value").agg(*_classes())
               .withColumn("_rows", F.col("DEFAULTS") + F.col("NON_DEFAULTS")).withColumn("_range", ranges))
    # Missing values have no range and add nothing; a filter here would keep Spark from reusing the counts.
    totals = counted.groupBy("INPUT", "_range").agg(F.sum(F.when(known, F.col("_rows"))).alias("_n"))
    before = Window.partitionBy("INPUT").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("INPUT", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                            F.sum("_n").over(Window.partitionBy("INPUT")).alias("_all"))
    within = Window.partitionBy("INPUT", "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.col("_before") + F.sum("_rows").over(within) - F.col("_rows")
    ranked = counted.join(offsets, ["INPUT", "_range"], "left").withColumn("_below", below)
    place = F.coalesce(F.floor(F.lit(bins) * F.col("_below") / F.col("_all")) + 1, F.lit(0)).cast("int")
    return ranked.groupBy("INPUT", place.alias("BIN")).agg(
        F.min("_value").alias("LO"), F.max("_value").alias("HI"), F.lit(None).cast("string").alias("LEVEL"),
        F.sum("DEFAULTS").alias("DEFAULTS"), F.sum("NON_DEFAULTS").alias("NON_DEFAULTS"))


def _level_bins(apps: DataFrame, columns: list[str]) -> DataFrame:
    """One bin a level. Levels are few, so all of a column are numbered in one task."""
    items = [F.struct(F.lit(c).alias("INPUT"), F.col(c).cast("string").alias("LEVEL")) for c in columns]
    counted = apps.select(C.LABEL, F.inline(F.array(*items))).groupBy("INPUT", "LEVEL").agg(*_classes())
    number = F.count("LEVEL").over(Window.partitionBy("INPUT").orderBy(F.asc_nulls_first("LEVEL"))).cast("int")
    missing = F.lit(None).cast("double")
    return counted.select("INPUT", number.alias("BIN"), missing.alias("LO"), missing.alias("HI"), "LEVEL", "DEFAULTS", "NON_DEFAULTS")
