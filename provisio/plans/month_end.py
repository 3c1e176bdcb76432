"""Month end: bring the history up to date and explain how expected loss moved between stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import ecl
from provisio.operators import feed as feed_ops
from provisio.operators import loss
from provisio.plans import ecl_run, refresh
from provisio.sources.schemas import RESULTS
from provisio.sources.store import TableStore


def restaged_results(results: DataFrame, client_stages: DataFrame) -> DataFrame:
    """``results`` with the stages of ``client_stages`` (1 for absent clients) and the loss that follows from them."""
    stages = loss.stage_from_history(results, client_stages).select(C.CLIENT, F.col("CURRENT_STAGE").alias("IFRS9_STAGE"))
    return (results.drop("IFRS9_STAGE", "ECL").join(stages, C.CLIENT)
            .withColumn("ECL", ecl("PD", "LGD", "EAD", "IFRS9_STAGE")).select(results.columns))


def stage_movement(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Clients, exposure and loss by the stage before and after; both frames hold the same clients."""
    before = opening.select(C.CLIENT, "EAD", F.col("IFRS9_STAGE").alias("OPENING_STAGE"), F.col("ECL").alias("_opening"))
    after = closing.select(C.CLIENT, F.col("IFRS9_STAGE").alias("CLOSING_STAGE"), F.col("ECL").alias("_closing"))
    return (before.join(after, C.CLIENT).groupBy("OPENING_STAGE", "CLOSING_STAGE")
            .agg(F.count(F.lit(1)).alias("NUM_CLIENTS"), F.sum("EAD").alias("TOTAL_EAD"),
                 F.sum("_opening").alias("OPENING_ECL"), F.sum("_closing").alias("CLOSING_ECL"))
            .withColumn("ECL_CHANGE", F.col("CLOSING_ECL") - F.col("OPENING_ECL")))


def run_month_end(spark: SparkSession, applications_path: str, history_path: str, feed: DataFrame,
                  store: TableStore | None = None) -> DataFrame:
    """The full run, then the same portfolio restaged on the history with ``feed`` merged in.

    All tables and views then show the closing position: the merged history, the results and what
    is computed from them. ``ecl_results_opening`` keeps the opening position. PD, LGD and EAD stay
    those of the opening position. Returns the written table ``ecl_stage_movement``.
    """
    store = store or TableStore(spark)
    run = ecl_run.run_ecl(spark, applications_path, history_path, store)
    opening = store.write(run.results, "ecl_results_opening", RESULTS)
    merged = store.write(feed_ops.merge_feed(store.table("pos_cash_balance"), feed), "pos_cash_balance_merged")
    store.write(merged, "pos_cash_balance")
    refresh.publish_datamart(store)
    closing = refresh.write_results(store, restaged_results(opening, store.table("v_client_current_stage")))
    ecl_run.write_summaries(store, closing, run.metrics)
    return store.write(stage_movement(opening, closing), "ecl_stage_movement")
