"""Daily feed arrival counts as a checkpointed stream.

Each micro-batch stores its counts per UTC day of INGESTED_AT and loan, then
counts the days that it touches anew from all stored counts and writes the
daily table. All columns of the table so cover the same files. No row is ever
dropped as late: a delivery for an old day updates that day. A batch that is
replayed after a failure replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from provisio import config as C
from provisio.functions.columns import utc_day
from provisio.sources.schemas import FEED
from provisio.streaming import versions
from provisio.streaming.staging_stream import default_checkpoint

DAILY_SCHEMA = "DAY date, ROWS bigint, LOANS bigint, NEW_MONTH_ROWS bigint, ARREARS_90_ROWS bigint"


def _process(spark: SparkSession, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(utc_day(F.col("INGESTED_AT")).alias("DAY"), C.LOAN).agg(
            F.count(F.lit(1)).alias("ROWS"), F.count_if(F.col(C.MONTH) == 0).alias("NEW_MONTH_ROWS"),
            F.count_if(F.col(C.DPD) > C.IMPAIRED_DPD).alias("ARREARS_90_ROWS"))
        # Sorted by day, so that later batches skip the parts without a day that they touch.
        counts.sortWithinPartitions("DAY").write.mode("overwrite").parquet(f"{state}/counts/batch={batch_id}")
        touched = [r["DAY"] for r in spark.read.parquet(f"{state}/counts/batch={batch_id}").select("DAY").distinct().collect()]
        stored = spark.read.parquet(f"{state}/counts").where((F.col("batch") <= batch_id) & F.col("DAY").isin(touched))
        days = stored.groupBy("DAY").agg(F.sum("ROWS").alias("ROWS"), F.count_distinct(C.LOAN).alias("LOANS"),
                                         F.sum("NEW_MONTH_ROWS").alias("NEW_MONTH_ROWS"), F.sum("ARREARS_90_ROWS").alias("ARREARS_90_ROWS"))
        last = versions.latest_version(spark, state, before=batch_id)
        if last is not None:
            earlier = spark.read.schema(DAILY_SCHEMA).parquet(versions.version_path(state, "daily", last))
            days = earlier.where(~F.col("DAY").isin(touched)).unionByName(days)
        versions.write_version(days, state, "daily", batch_id)
        versions.record_version(spark, state, batch_id)
    return handle


def start_feed_stream(spark: SparkSession, source: str, checkpoint: str, glob: str | None = None,
                      files_per_batch: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(FEED)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source).writeStream.foreachBatch(_process(spark, f"{checkpoint}/state"))
              .option("checkpointLocation", f"{checkpoint}/query"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    return versions.read_latest(spark, f"{checkpoint}/state", "daily", DAILY_SCHEMA).orderBy("DAY")


def run_feed_arrivals(spark: SparkSession, source: str, checkpoint: str | None = None,
                      glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed files that ``source`` matches to the end and return the daily table."""
    checkpoint = checkpoint or default_checkpoint(spark, "feed-arrivals")
    start_feed_stream(spark, source, checkpoint, glob, files_per_batch).awaitTermination()
    return daily_table(spark, checkpoint)
