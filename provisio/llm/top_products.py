"""Exact search for the largest inner products with MaxScore, in shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provisio.llm.store import stored
from provisio.llm.vectors import matrix, with_whole_vectors

SHARD, QUERIES = 16_384, 4_096
_FIRST, _PROBED = 256, 8


def top_products(rows: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                 scale: int = 1024) -> DataFrame:
    """For each row for which ``queries`` holds, the ``k`` other rows with the largest inner products.

    Components are first replaced by the floor of ``scale`` times them, so scores are exact. Each
    dimension is a term, whose postings are the rows' components. Rows are dealt into shards and
    queries into blocks; every shard meets every block in a task of bounded size, which answers each
    query by MaxScore, and the shards' answers are merged.

    Returns ``query_id``, ``rank`` from 1, the key and ``score``; of equal scores the smaller key comes
    first. Vectors that are null or hold null or non-finite components take no part, and shorter
    vectors count as ending in zeros. Rows that repeat a key are rows of their own: each query has its
    answers, and finds the others. Null keys come last, and a null in ``queries`` counts as false. An
    empty table gives no rows. Scores beyond the range of a long become its limits.
    """
    numbered = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    table = stored(with_whole_vectors(numbered, "vector", scale).withColumn("node", F.monotonically_increasing_id()))
    size = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    shards, blocks = (max(1, -(-size[name] // limit)) for name, limit in (("rows", SHARD), ("queries", QUERIES)))

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return side.select("node", "key", "vector", F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)).groupBy("shard", "block")

    found = dealt(table.where("asks"), "block", blocks, "shard", shards).cogroup(dealt(table, "shard", shards, "block", blocks)).applyInArrow(
        _searched(size["width"] or 0, k), "query long, node long, score long")
    keys = table.select("node", "key")
    named = stored(found).join(keys, "node").join(table.where("asks").select(F.col("node").alias("query"), F.col("key").alias("query_id")), "query")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"), "node")
    return (named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("key").alias(key), "score"))


def _searched(width: int, k: int):
    """A function that answers a block of queries from one shard."""

    def run(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("node", "ascending")])
        asked, node = queries["node"].to_numpy(), shard["node"].to_numpy()
        weights, rows = matrix(queries["vector"], width), matrix(shard["vector"], width)
        largest = float(np.abs(weights).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
        # Sums of doubles are exact up to 2**53; beyond it Python's own numbers are.
        exact = np.float64 if largest < 2.0**53 else object
        postings = np.ascontiguousarray(rows.T.astype(exact))
        answers = [max_score(weight.astype(exact), postings, np.flatnonzero(node == query), k) for weight, query in zip(weights, asked, strict=True)]
        places = np.concatenate([place for place, _ in answers] or [node[:0]]).astype(np.int64)
        limits = np.iinfo(np.int64)
        scores = [min(max(int(score), limits.min), limits.max) for _, found in answers for score in found]
        return pa.table({"query": np.repeat(asked, [len(place) for place, _ in answers]), "node": node[places],
                         "score": pa.array(scores, pa.int64())})

    return run


def max_score(weights: np.ndarray, postings: np.ndarray, excluded: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best rows, of equal ones the first.

    ``postings`` has a line for each term. Terms are sorted by the most that they can add to a
    score. Those whose bounds together don't exceed the ``k``-th best score so far aren't essential: all
    others are summed for every row, and these only for rows that can still exceed that score.
    """
    total = postings.shape[1]
    bounds = np.maximum(weights * postings.max(axis=1), weights * postings.min(axis=1)) if total else weights
    terms = np.argsort(bounds, kind="stable")
    reach = np.append(0, np.cumsum(bounds[terms]))
    places, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=postings.dtype)
    low, size = 0, _FIRST
    while low < total:
        floor = scores.min() if len(scores) == k else None
        probed = 0 if floor is None else int(np.argmax(np.append(reach[1:] > floor, True)))
        part = postings[:, low : low + size]
        place = np.arange(part.shape[1])
        score = weights[terms[probed:]] @ part[terms[probed:]]
        while floor is not None:
            able = score + reach[probed] > floor
            place, score = place[able], score[able]
            if not probed:
                break
            some = terms[max(0, probed - _PROBED) : probed]
            score = score + weights[some] @ part[np.ix_(some, place)]
            probed -= len(some)
        other = ~np.isin(place + low, excluded)
        places, scores = np.append(places, place[other] + low), np.append(scores, score[other])
        best = np.sort(np.argsort(-scores, kind="stable")[:k])
        places, scores = places[best], scores[best]
        low, size = low + size, size * 2
    return places, scores
