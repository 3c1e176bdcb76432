"""How each month's feed deliveries changed the stages of clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provisio import config as C
from provisio.functions.columns import utc_day
from provisio.operators.feed import feed_winners
from provisio.operators.staging import staged_rows


def stage_restatements(history: DataFrame, feed: DataFrame, **rules) -> DataFrame:
    """Clients whose current stage differs before and after a month's deliveries.

    The state after a delivery month is that of the history with everything merged that was
    delivered by its end. A row says which stage the client had before and after; NULL where the
    client was absent.

    The history isn't merged and staged once a month. Each row holds from its delivery to the next one
    for the same loan and month, and a loan is staged again only after deliveries that touch it. Only its last
    two months in the history, and what was delivered for these or later ones, can matter. Clients
    then count their loans in each stage, adding up changes, so a client with very many loans is
    combined before the shuffle.
    """
    day = utc_day(F.col("INGESTED_AT"))
    delivered = feed_winners(feed.withColumn("_from", F.year(day) * 12 + F.month(day) - 1), per=["_from"])
    columns = [C.CLIENT, C.LOAN, C.MONTH, C.DPD, "_from"]
    loan, of_history = Window.partitionBy(C.LOAN), F.col("_from") == 0
    rows = (history.withColumn("_from", F.lit(0)).select(columns).unionByName(delivered.select(columns)).repartition(C.LOAN)
            .withColumn("_last", F.max(F.when(of_history, F.col(C.MONTH))).over(loan))
            .withColumn("_before", F.max(F.when(of_history & (F.col(C.MONTH) < F.col("_last")), F.col(C.MONTH))).over(loan))
            .filter(F.col("_before").isNull() | (F.col(C.MONTH) >= F.col("_before"))))

    replaced = F.min("_from").over(Window.partitionBy(C.LOAN, C.MONTH).orderBy("_from").rangeBetween(1, Window.unboundedFollowing))
    states = F.filter("_states", lambda state: (state >= F.col("_from")) & (F.col("_until").isNull() | (state < F.col("_until"))))
    versions = (rows.withColumns({"_until": replaced, "_states": F.collect_set("_from").over(loan)})
                .withColumn("_state", F.explode(states)))
    latest = staged_rows(versions, version="_state", **rules).filter(F.col(C.MONTH) == F.col("LATEST_MONTH"))
    held = latest.groupBy(C.LOAN, "_state", C.CLIENT).agg(F.max("IFRS9_STAGE").alias("_stage"))
    following = F.min("_state").over(Window.partitionBy(C.LOAN).orderBy("_state").rangeBetween(1, Window.unboundedFollowing))
    changes = held.withColumn("_next", following).select(C.CLIENT, "_stage", F.inline(F.array(
        F.struct(F.col("_state").alias("_at"), F.lit(1).alias("_loans")), F.struct(F.col("_next").alias("_at"), F.lit(-1).alias("_loans")))))

    stages = (3, 2, 1)
    counts = changes.filter("_at IS NOT NULL").groupBy(C.CLIENT, "_at").agg(
        *[F.sum(F.when(F.col("_stage") == s, F.col("_loans")).otherwise(0)).alias(f"_in{s}") for s in stages])
    client = Window.partitionBy(C.CLIENT).orderBy("_at")
    worst = F.coalesce(*[F.when(F.sum(f"_in{s}").over(client) > 0, F.lit(s)) for s in stages])
    moved = counts.withColumn("NEW_STAGE", worst).withColumn("OLD_STAGE", F.lag("NEW_STAGE").over(client))
    month = F.make_date(F.floor(F.col("_at") / 12).cast("int"), F.col("_at") % 12 + 1, F.lit(1))
    return (moved.filter((F.col("_at") > 0) & ~F.col("OLD_STAGE").eqNullSafe(F.col("NEW_STAGE")))
            .select(C.CLIENT, month.alias("DELIVERY_MONTH"), "OLD_STAGE", "NEW_STAGE"))
