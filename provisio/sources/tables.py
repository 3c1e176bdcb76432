"""Typed reads of the input tables.

A table is read by column name and cast to its declared type; NaN in a double
column becomes NULL so that "missing" has one spelling downstream. Extra
columns in the file are ignored; a missing declared column fails the read and
names the column. Because only the declared columns are selected, the Parquet
scan reads only those columns, and later projections prune further.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provisio.functions.columns import clean_double
from provisio.sources import schemas


class MissingColumnError(ValueError):
    """A declared column is absent from the delivered input."""


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select ``schema``'s columns by name, cast each to its type, NaN as NULL."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing column(s) {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DoubleType):
            c = clean_double(c)
        elif df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: str = "input",
               fmt: str = "parquet") -> DataFrame:
    """Read a Parquet (or other Spark-readable) table and conform it to ``schema``."""
    return conform(spark.read.format(fmt).load(path), schema, table)


def read_applications(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.APPLICATIONS, "application_train", fmt)


def read_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.HISTORY, "pos_cash_balance", fmt)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.FEED, "pos_cash_feed", fmt)


def read_scenarios(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.SCENARIOS, "stress_scenarios", fmt)


def read_optional_history(spark: SparkSession, path: str,
                          read: Callable[..., DataFrame] = read_table) -> DataFrame | None:
    """The history table as ``read`` returns it, or None when its path does not exist.

    Only a missing path selects the no-history branch; any other read problem
    (a corrupt file, a missing column, no permission) is raised.
    """
    try:
        return read(spark, path, schemas.HISTORY, "pos_cash_balance")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
