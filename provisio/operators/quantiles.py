"""Exact and approximate medians of several columns, without one huge buffer.

An exact median over a billion rows cannot be held in one aggregation buffer
(``median`` keeps every distinct value). Instead, for all columns together:

1. one pass counts the values and brackets each median rank with
   ``percentile_approx``;
2. one pass counts the values below each bracket and inside it; a bracket that
   misses its middle ranks is widened, and the pass repeated;
3. a bracket of one value is the median; for the other columns, one pass emits
   the values inside the brackets (a few per 10,000 rows), which are counted
   per distinct value and ranked with a window per column.

Only the per-column medians reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class EmptyColumnError(ValueError):
    """A column has no non-missing values, so it has no median."""


def _values(df: DataFrame, c: str):
    x = F.col(f"`{c}`").cast("double")
    return F.when(~F.isnan(x), x)


def exact_medians(df: DataFrame, columns, accuracy: int = 10_000, fail_on_empty: bool = False) -> dict:
    """Exact median of each column over its non-NULL, non-NaN values.

    An even count gives the mean of the two middle values. Returns
    {column: median or None}; with ``fail_on_empty`` an all-missing column
    raises ``EmptyColumnError`` naming it. An approximate bracket around the
    middle is counted exactly, so no buffer holds a whole column.
    """
    columns = list(columns)
    if not columns:
        return {}
    values = df.select(*[_values(df, c).alias(f"v{i}") for i, c in enumerate(columns)])
    spread = 3.0 / accuracy
    first = values.agg(*[F.struct(F.count(v).alias("n"), _bracket(v, spread, accuracy).alias("bracket")).alias(v) for v in values.columns]).first()
    empty = [c for c, v in zip(columns, values.columns, strict=True) if not first[v]["n"]]
    if empty and fail_on_empty:
        raise EmptyColumnError(f"no values to take a median of in column(s) {', '.join(empty)}")
    counts = {v: first[v]["n"] for v in values.columns if first[v]["n"]}
    if not counts:
        return dict.fromkeys(columns)
    brackets = {v: first[v]["bracket"] for v in counts}
    middle = {v: ((n - 1) // 2 + 1, n // 2 + 1) for v, n in counts.items()}

    below: dict = {}
    missed = list(counts)
    while missed:
        row = values.agg(*[F.struct(F.count_if(F.col(v) < brackets[v][0]).alias("below"), F.count_if(F.col(v) <= brackets[v][1]).alias("upto"))
                           .alias(v) for v in missed]).first()
        below |= {v: row[v]["below"] for v in missed}
        missed = [v for v in missed if not row[v]["below"] < middle[v][0] <= middle[v][1] <= row[v]["upto"]]
        if missed:
            spread = min(0.5, 10 * spread)
            brackets |= values.agg(*[_bracket(v, spread, accuracy).alias(v) for v in missed]).first().asDict()

    # Whole numbers with few values often have such a bracket, and most of their rows would lie inside.
    found = {v: low + 0.0 for v, (low, high) in brackets.items() if low == high}
    counts = {v: n for v, n in counts.items() if v not in found}
    if not counts:
        return {c: found.get(v) for c, v in zip(columns, values.columns, strict=True)}

    # Few rows have a value inside; only for these are the columns' values put side by side.
    some = reduce(or_, (F.col(v).between(*brackets[v]) for v in counts))
    inside = values.where(some).select(F.inline(F.filter(
        F.array(*[F.struct(F.lit(v).alias("col"), F.lit(below[v]).cast("long").alias("before"), *[F.lit(rank).cast("long").alias(name) for name, rank in zip(("low", "high"), middle[v], strict=True)],
                           F.when(F.col(v).between(*brackets[v]), F.col(v)).alias("v")) for v in counts]),
        lambda item: item["v"].isNotNull())))
    counted = inside.groupBy("col", "before", "low", "high", "v").agg(F.count(F.lit(1)).alias("k"))
    upto = F.col("before") + F.sum("k").over(Window.partitionBy("col").orderBy("v"))
    holds = [(F.col("upto") - F.col("k") < F.col(rank)) & (F.col("upto") >= F.col(rank)) for rank in ("low", "high")]
    picked = counted.withColumn("upto", upto).groupBy("col").agg(*[F.max(F.when(held, F.col("v"))).alias(name) for held, name in zip(holds, "ab", strict=True)])
    found |= {r["col"]: r["a"] if r["a"] == r["b"] else (r["a"] + r["b"]) / 2.0 for r in picked.collect()}
    return {c: found.get(v) for c, v in zip(columns, values.columns, strict=True)}


def _bracket(value: str, spread: float, accuracy: int) -> Column:
    """Values whose ranks are about ``spread`` of all below and above the middle."""
    return F.percentile_approx(value, F.lit([0.5 - spread, 0.5 + spread]), accuracy)


def approx_medians(df: DataFrame, columns, accuracy: int = 10_000, fail_on_empty: bool = False) -> dict:
    """A value of each column whose rank is within n / ``accuracy`` of the median rank.

    One pass of ``percentile_approx`` (a mergeable quantile sketch per
    column); the result is always one of the column's own values.
    """
    columns = list(columns)
    row = df.agg(*[F.percentile_approx(_values(df, c), 0.5, accuracy).alias(f"m{i}")
                   for i, c in enumerate(columns)]).first()
    out = {c: row[f"m{i}"] for i, c in enumerate(columns)}
    empty = [c for c, v in out.items() if v is None or (isinstance(v, float) and math.isnan(v))]
    if empty and fail_on_empty:
        raise EmptyColumnError(f"no values to take a median of in column(s) {', '.join(empty)}")
    return out
