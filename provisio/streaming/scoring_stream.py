"""Applications scored with a saved model as they arrive.

The stream only projects each row and appends it to the scored table. Progress and the list of
committed files live under the checkpoint, so a restart neither loses nor repeats an application.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from provisio.plans.saved_model import SavedModel
from provisio.sources.schemas import APPLICATIONS
from provisio.streaming.staging_stream import default_checkpoint

SCORED_SCHEMA = "SK_ID_CURR bigint, PD double, SCORE double, Score_Band string"


def start_scoring_stream(spark: SparkSession, source: str, model: SavedModel, checkpoint: str,
                         files_per_batch: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Start scoring the application files that ``source`` matches; see ``start_staging_stream`` for ``trigger_once``."""
    reader = spark.readStream.schema(APPLICATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (model.scores(reader.parquet(source)).writeStream.format("parquet").option("path", f"{checkpoint}/scores")
              .option("checkpointLocation", f"{checkpoint}/query"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def scored_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    """All applications scored so far."""
    try:
        return spark.read.schema(SCORED_SCHEMA).parquet(f"{checkpoint}/scores")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":   # nothing has arrived yet
            return spark.createDataFrame([], SCORED_SCHEMA)
        raise


def run_scoring_stream(spark: SparkSession, source: str, model: SavedModel, checkpoint: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Score what is there now and return the scored table."""
    checkpoint = checkpoint or default_checkpoint(spark, "scoring-stream")
    start_scoring_stream(spark, source, model, checkpoint, files_per_batch).awaitTermination()
    return scored_table(spark, checkpoint)
