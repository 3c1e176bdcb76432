"""Result tables and views in the session's catalog, where later sessions find them by name.

A table is saved as Parquet files in its own folder under the store's root and
registered in the catalog's current database. Writing it again replaces its
rows, so there is one copy. A job can't replace a table that it is reading:
it writes to another name first. A table that the catalog doesn't know yet gets
a folder that no other application uses, so applications with catalogs of their
own can run at once in one warehouse.

The root defaults to a ``provisio`` folder inside the session's
``spark.sql.warehouse.dir``, the shared location a cluster names for tables.
With a metastore, tables and views also outlive the application.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provisio.sources.tables import conform

# Names this application's folders: local applications that start together may share an application id.
_APPLICATION = uuid.uuid4().hex[:12]


def default_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/provisio"


def _plain(path: str) -> str:
    """``path`` without its scheme, as the catalog may write ``file:/a`` for ``/a`` or ``file:///a``."""
    return re.sub(r"^\w+:/*(?=/)", "", path)


class TableStore:
    """Named tables and views of one session's catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    def path_of(self, name: str) -> str:
        """The folder of table ``name``: the one that the catalog knows, if it is under the root, or else this application's."""
        if self.spark.catalog.tableExists(name):
            known = self.spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").collect()
            path = known[-1]["data_type"] if known else ""
            if _plain(path).startswith(f"{_plain(self.root)}/"):
                return path
        return f"{self.root}/{self.spark.sparkContext.applicationId}-{_APPLICATION}/{name}"

    def write(self, df: DataFrame, name: str, schema: T.StructType | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name``, replacing its rows, and return the written rows."""
        if schema is not None:
            df = conform(df, schema, name)
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path_of(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
        out = self.spark.table(name)
        return out if schema is None else out.select(*[f.name for f in schema.fields])

    def publish(self, name: str, query: str) -> DataFrame:
        """Publish a view by its SQL text, replacing any earlier definition of that name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return self.spark.table(name)

    def drop(self, name: str) -> None:
        """Take a table or view out of the catalog, if it is there; a table's files stay until it is written again."""
        if self.spark.catalog.tableExists(name):
            kind = "VIEW" if self.spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(name)

    def row_counts(self, names: list[str], name_column: str = "VIEW_NAME") -> DataFrame:
        """One row per name with the number of rows the table or view holds."""
        counts = (self.spark.table(name).agg(F.lit(name).alias(name_column), F.count(F.lit(1)).alias("ROW_COUNT")) for name in names)
        return reduce(DataFrame.unionAll, counts)
