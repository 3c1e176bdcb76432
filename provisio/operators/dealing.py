"""Dealing rows to tasks by a key, in as many parts as the table's size asks for."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

# Rows that one task sorts or groups. Repayment rows compress so well that parts chosen by their size
# in bytes would hold many millions of rows.
TASK_ROWS = 1_000_000


def deal(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys``, about ``TASK_ROWS`` rows to a task.

    A task's memory so stays the same however large the table is. ``rows`` is the number of rows where it is
    known; else they are counted, which for stored tables reads little more than the files' footers.
    """
    return df.repartition(parts(df, rows), *keys)


def parts(df: DataFrame, rows: int | None = None) -> int:
    """How many tasks ``deal`` gives the rows of ``df`` to."""
    rows = df.count() if rows is None else rows
    return max(df.sparkSession.sparkContext.defaultParallelism, ceil(rows / TASK_ROWS))
