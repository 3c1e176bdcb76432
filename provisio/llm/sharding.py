"""Sharding of a table along a Hilbert curve through several of its columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from provisio.llm.hilbert import hilbert_index
from provisio.llm.store import stored, stored_bytes, with_results

_PARTITION_BYTES = 32_000_000


def hilbert_shards(rows: DataFrame, dimensions: dict[str, Column], key: str, shards: int, bits: int = 8) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, near values of all ``dimensions`` in the same shard.

    Each value of a dimension, a number or a string, is placed by its quantile on ``2**bits`` steps;
    the steps' Hilbert index, then the key, order all rows, and the order is cut into ``shards``
    runs whose sizes differ by one at most. Files written by shard and slot then have narrow value
    ranges in every dimension, so a reader can skip most of them.

    ``slot`` counts from 0 in each shard. Null values of a dimension come before all others. Rows
    that repeat a key get places of their own. Columns named like a result are replaced.
    """
    named = {f"d{i}": value for i, value in enumerate(dimensions.values())}
    table = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), stored_bytes(rows).alias("bytes"), *(value.alias(name) for name, value in named.items()))
    words = [name for name in named if isinstance(table.schema[name].dataType, StringType)]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = table.agg(F.sum("bytes").alias("bytes"), *(
        F.percentile_approx(name, F.lit(steps), 100 << bits).alias(name) for name in named if name not in words)).first()
    edges = [_string_cuts(table, name, 1 << bits) if name in words else np.array(cuts[name] or [], dtype=np.float64) for name in named]

    @F.pandas_udf(LongType())
    def curve(*values: pd.Series) -> pd.Series:
        cells = [np.searchsorted(edge, value.fillna("").to_numpy(object) if edge.dtype == object else value.fillna(-np.inf).to_numpy(np.float64), side="left")
                 for edge, value in zip(edges, values, strict=True)]
        return pd.Series(hilbert_index(np.column_stack(cells), bits))

    order = ["curve", "key"]
    ordered = (table.select("row", "key", curve(*named).alias("curve"))
               .repartitionByRange(1 + (cuts["bytes"] or 0) // _PARTITION_BYTES, *order).sortWithinPartitions(*order)
               .select("row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")))
    ordered = stored(ordered)
    # One row for each partition, so these totals over all of them stay small.
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    rank = F.col("before") + F.col("place")
    shard = F.expr(f"cast((before + place) * {shards} div total as int)")
    first = F.expr(f"((cast((before + place) * {shards} div total as int) * total) + {shards - 1}) div {shards}")
    return with_results(ordered.join(parts, "part"), "row", {"shard": shard, "slot": rank - first})


def _string_cuts(table: DataFrame, name: str, steps: int) -> np.ndarray:
    """The values that end each of ``steps`` equal parts of the column's rows in order, compared as a whole.

    Rows are counted for each value first. Running totals are taken within ranges of values, so no
    task orders all of them; a value that fills several parts is repeated.
    """
    counted = table.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = stored(counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ends = (ranged.join(totals, "part").withColumn("upto", upto)
            .select("value", F.expr(f"(upto - n) * {steps} div total").alias("low"), F.expr(f"upto * {steps} div total").alias("high")))
    found = sorted((r["low"], r["high"], r["value"]) for r in ends.where("low < high").collect())  # at most ``steps`` values
    return np.array([value for low, high, value in found for _ in range(low, min(high, steps - 1))], dtype=object)
