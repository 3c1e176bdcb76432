"""Upserting delivered feed rows into the repayment history.

For each (loan, month) in the feed the newest delivery wins: latest
INGESTED_AT, then the highest DPD (NULL lowest), then the remaining columns
as a tie-break so a rerun picks the same row. The winner is one ``max`` of a
struct per key, which combines map-side. The merged history is the history
minus the feed's keys (an anti join on loan and month) plus one winner per
key; merging the same feed again gives the same rows. Only the months that the
feed holds are joined: all other rows stay where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio import config as C
from provisio.sources.schemas import HISTORY, names

KEY = [C.LOAN, C.MONTH]


def feed_winners(feed: DataFrame, per: list[str] | None = None) -> DataFrame:
    """One row per (loan, month) of the feed: the newest delivery, in history columns.

    With ``per``, one row for each value of these columns too, which then come last.
    """
    per = per or []
    others = [c for c in names(HISTORY) if c not in KEY]
    order = F.struct(
        F.col("INGESTED_AT").alias("_t"), F.col(C.DPD).isNotNull().alias("_has_dpd"), F.col(C.DPD).alias("_dpd"),
        *[F.col(c).alias(c) for c in others])
    best = feed.groupBy(*KEY, *per).agg(F.max(order).alias("_w"))
    return best.select(*[F.col(c) if c in KEY else F.col(f"_w.{c}").alias(c) for c in names(HISTORY)], *per)


def merge_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """The history with every feed key replaced by its winning delivery."""
    winners = feed_winners(feed)
    # At most one number for each month of the history.
    months = [r[C.MONTH] for r in feed.select(C.MONTH).distinct().collect()]
    delivered = F.coalesce(F.col(C.MONTH).isin(months), F.lit(False))
    kept = history.filter(~delivered).select(*names(HISTORY)).unionByName(
        history.filter(delivered).join(winners.select(*KEY), KEY, "left_anti").select(*names(HISTORY)))
    return kept.unionByName(winners.select(*names(HISTORY)))
