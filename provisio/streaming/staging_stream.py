"""Staging kept current while history rows arrive as a stream of files.

A late row changes the previous-DPD chain of every later row of its loan, and
may raise the loan's latest month, so its loan has to be staged anew. All state
is split into buckets by a hash of the loan. Each micro-batch:

1. stores its raw rows as ``raw/batch=<id>``, by bucket;
2. stages the buckets that it touches from all their raw rows, and replaces
   those buckets of the staged table; other buckets' files stay as they are;
3. replaces the same buckets of the client summaries. A loan lies in one
   bucket, so a client's stage follows from its summaries.

A batch that is replayed after a failure writes the same rows again, so
restarts neither lose nor repeat any. After the stream has seen every row, the
staged table equals the batch staging view over the whole history and the
client table equals the batch client stage, whatever the order and batch split
of the files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from provisio import config as C
from provisio.operators import staging
from provisio.sources.schemas import HISTORY
from provisio.sources.tables import conform

STAGED_SCHEMA = ("SK_ID_CURR bigint, SK_ID_PREV bigint, MONTHS_BALANCE bigint, SK_DPD bigint, "
                 "SK_DPD_PREV_MONTH bigint, IFRS9_STAGE int, LATEST_MONTH bigint")
CLIENT_SCHEMA = "SK_ID_CURR bigint, CURRENT_STAGE int, MAX_DPD bigint, NUM_LOANS bigint"


def stream_path(folder: str, table: str) -> str:
    """A pattern that matches only ``<table>.parquet``, be it one file or a folder of part files.

    A stream reads a folder or a pattern, but not the plain path of a single file.
    """
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def default_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint folder for ``name`` under the session's shared checkpoint location."""
    base = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def loan_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(C.LOAN), F.lit(buckets)).cast("int")


def _process(state: str, buckets: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession   # the stream's own, so that the setting stays within it
        # A task keeps a file open for each bucket. Else it would sort all its rows by bucket first, and
        # one part of a history file holds many millions.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", buckets + 1)
        rows = conform(batch, HISTORY, "pos_cash_balance").withColumn("bucket", loan_bucket(buckets))
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{state}/raw/batch={batch_id}")
        # At most one number for each bucket.
        touched = [r["bucket"] for r in spark.read.schema(f"{C.LOAN} bigint, bucket int").parquet(f"{state}/raw/batch={batch_id}")
                   .select("bucket").distinct().collect()]
        raw = spark.read.option("basePath", f"{state}/raw").parquet(f"{state}/raw")
        raw = raw.where((F.col("batch") <= batch_id) & F.col("bucket").isin(touched))
        staged = staging.monthly_stage(conform(raw, HISTORY, "pos_cash_balance")).withColumn("bucket", loan_bucket(buckets))
        _replace_buckets(staged, f"{state}/staged")
        current = _buckets(spark, f"{state}/staged", STAGED_SCHEMA).where(F.col("bucket").isin(touched))
        latest = current.where(F.col(C.MONTH) == F.col("LATEST_MONTH"))
        _replace_buckets(latest.groupBy("bucket", C.CLIENT).agg(
            F.max("IFRS9_STAGE").alias("CURRENT_STAGE"), F.max(C.DPD).alias("MAX_DPD"), F.count_distinct(C.LOAN).alias("NUM_LOANS")), f"{state}/clients")
    return handle


def _replace_buckets(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def _buckets(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all buckets; none before the first batch."""
    try:
        return spark.read.schema(f"{schema}, bucket int").parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], f"{schema}, bucket int")
        raise


def start_staging_stream(spark: SparkSession, source: str, checkpoint: str, glob: str | None = None,
                         files_per_batch: int | None = None, trigger_once: bool = True, buckets: int = 16) -> StreamingQuery:
    """Start the stream over history files in folder ``source``.

    ``glob`` restricts the files read (for a folder holding other tables);
    ``trigger_once`` processes what is there and stops (availableNow), else
    the query keeps running and picks up new files as they land. ``buckets`` must stay the same for
    a checkpoint; more of them make small batches cheaper.
    """
    reader = spark.readStream.schema(HISTORY)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    state = f"{checkpoint}/state"
    writer = stream.writeStream.foreachBatch(_process(state, buckets)).option("checkpointLocation", f"{checkpoint}/query")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    return _buckets(spark, f"{checkpoint}/state/staged", STAGED_SCHEMA).drop("bucket")


def client_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    summaries = _buckets(spark, f"{checkpoint}/state/clients", CLIENT_SCHEMA)
    return summaries.groupBy(C.CLIENT).agg(F.max("CURRENT_STAGE").alias("CURRENT_STAGE"), F.max("MAX_DPD").alias("MAX_DPD"), F.sum("NUM_LOANS").alias("NUM_LOANS"))


def run_staging_stream(spark: SparkSession, source: str, checkpoint: str | None = None,
                       glob: str | None = None, files_per_batch: int | None = None) -> str:
    """Run the stream over what is in ``source`` now and return its checkpoint folder."""
    checkpoint = checkpoint or default_checkpoint(spark, "staging-stream")
    q = start_staging_stream(spark, source, checkpoint, glob, files_per_batch, trigger_once=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return checkpoint


def run_client_stage_stream(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Stream ``pos_cash_balance.parquet`` in ``folder`` and return the maintained client table."""
    cp = run_staging_stream(spark, stream_path(folder, "pos_cash_balance"), checkpoint)
    return client_table(spark, cp)


def run_monthly_stage_stream(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Stream ``pos_cash_balance.parquet`` in ``folder`` and return the maintained staged table."""
    cp = run_staging_stream(spark, stream_path(folder, "pos_cash_balance"), checkpoint)
    return staged_table(spark, cp)
