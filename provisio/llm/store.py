"""Reading corpus tables and keeping intermediate results in the folder that all executors share."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine takes a temporary folder; on a cluster it is an
    error, as the executors couldn't read one.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="provisio-"))
        folder = context.getCheckpointDir()
    return folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later stages reread the files instead of repeating the work, also after executors are lost.
    The files go when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/provisio-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def stored_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes: those of its strings and binaries, and eight for any other column."""
    long = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    return sum(long, F.lit(8 * len(df.columns)).cast("long"))


def with_results(df: DataFrame, row: str, results: dict[str, Column]) -> DataFrame:
    """The columns of the struct ``row`` and then ``results``, which replace columns of their names."""
    taken = {name.lower() for name in results}
    kept = [F.col(row)[name].alias(name) for name in df.schema[row].dataType.names if name.lower() not in taken]
    return df.select(*kept, *(value.alias(name) for name, value in results.items()))
