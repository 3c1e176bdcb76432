"""Exact counts of documents and tokens for every context limit."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from provisio.llm.store import stored
from provisio.llm.tokens import tokenizer_file, word_ids

_BLOCK = 1024


def length_histogram(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Documents and tokens by encoded length, with totals for a context limit of that length.

    One row for each ``length`` that occurs: ``documents`` of that length; ``longer`` documents;
    ``tokens`` of the documents up to that length; ``truncated_tokens``, the total when every
    document is cut at ``length``; ``quantile``, the share of documents up to that length. Between
    two lengths nothing changes but ``truncated_tokens``, which grows by ``longer`` a token, so the
    table answers every limit. Null and empty texts have length 0; an empty table gives no row.
    """
    path = tokenizer_file(tokenizer)

    @F.pandas_udf(LongType())
    def token_count(texts: pd.Series) -> pd.Series:
        encoder = word_ids(path)
        return texts.map(lambda value: len(encoder.of(value)) // 2).astype("int64")

    # Stored, as it is read twice below and texts should be encoded once.
    counts = stored(docs.select(token_count(F.col(text)).alias("length")).groupBy("length")
                    .agg(F.count(F.lit(1)).alias("documents"))
                    .withColumn("block", F.floor(F.col("length") / _BLOCK)))
    # Suffix sums in two steps: over blocks of lengths, then over the at most 1,024 lengths of a block.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("length")).alias("t"))
    offsets = blocks.select("block", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "nt"),
                            F.sum("n").over(Window.partitionBy()).alias("n_all"), F.sum("t").over(Window.partitionBy()).alias("t_all"))
    within = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.join(offsets, "block").select(
        "length", "documents", "n_all", "t_all",
        (F.col("n_above") + F.coalesce(F.sum("documents").over(within), F.lit(0))).alias("longer"),
        (F.col("t_above") + F.coalesce(F.sum(F.col("documents") * F.col("length")).over(within), F.lit(0))).alias("longer_tokens"))
    tokens = F.col("t_all") - F.col("longer_tokens")
    return sums.select("length", "documents", "longer", tokens.alias("tokens"),
                       (tokens + F.col("longer") * F.col("length")).alias("truncated_tokens"),
                       (1 - F.col("longer") / F.col("n_all")).alias("quantile"))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row ``truncated_tokens``: all tokens when every document is cut at ``limit``."""
    below = histogram.where(F.col("length") <= limit).agg(F.max_by(F.struct("tokens", "longer"), "length").alias("at"))
    everything = histogram.agg(F.sum("documents").alias("documents"))
    return below.join(everything).select(
        F.coalesce(F.col("at.tokens") + F.col("at.longer") * limit, F.col("documents") * limit, F.lit(0)).alias("truncated_tokens"))
