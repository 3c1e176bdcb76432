"""Versioned tables written from ``foreachBatch``.

Micro-batch ``i`` writes every table it maintains to ``<root>/<table>/v=<i>``
with overwrite, then records ``i`` under ``<root>/_versions``. A batch that
is replayed after a failure rewrites the same folders with the same rows,
so restarts neither lose nor double-count; readers take the newest recorded
version. All paths live under the query's checkpoint location.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/v={batch_id}"


def write_version(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, table, batch_id))


def record_version(spark: SparkSession, root: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("overwrite").parquet(
        f"{root}/_versions/b={batch_id}")


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest recorded batch id (below ``before`` when given), None if there is none."""
    try:
        marks = spark.read.parquet(f"{root}/_versions")
        if before is not None:
            marks = marks.filter(F.col("b") < before)
        row = marks.agg(F.max("b")).first()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":   # no batch has completed yet
            return None
        raise
    return None if row[0] is None else int(row[0])


def read_latest(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The newest committed version of ``table``, or an empty frame before the first batch."""
    v = latest_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, table, v))
