"""Near copies of embeddings: spherical-cap filters from random product codes, exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from math import erfc, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.llm.components import components, group_heads
from provisio.llm.near_copies import shared_counts, spanning
from provisio.llm.store import stored
from provisio.llm.tiles import tiled


# Independent product codes: the fewer there are, the more do the filters of a pair depend on each other.
CODES = 16


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9,
                 shared_filters: float = 18) -> DataFrame:
    """Links and connected components of vectors whose cosine is ``cosine`` or more.

    A filter is the cap of directions around a random code word. There are about as many filters as
    vectors; a vector is decoded to the list of all whose cap holds it, and vectors with a common
    filter are compared exactly, in double precision. Two vectors at the given cosine have
    ``shared_filters`` in common on average, which misses about one such pair in a thousand; closer
    ones have more.

    Returns a row for each row of ``rows``: the key, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest key reachable by links) and ``kept`` (one row of each component).
    Vectors that are null, zero or hold a null or non-finite component link with nothing, and
    vectors of different lengths don't link. Rows with equal vectors are compared once.
    """
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    table = stored(rows.select(F.monotonically_increasing_id().alias("node"), F.col(key).alias("key"),
                               F.when(valid, F.col(vector).cast("array<double>")).alias("vector")))
    usable = table.where("vector is not null")
    distinct = stored(usable.groupBy("vector").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies")))

    words = max(8, round(sqrt(distinct.count() / CODES)))
    threshold = _threshold(CODES * words**2, cosine, shared_filters)
    decoded = stored(distinct.select("node", "copies", "vector").mapInPandas(
        _decoded(words, threshold), "node long, copies long, vector array<double>, filters array<long>"))
    tiles = tiled(decoded.select(F.explode("filters").alias("bucket"), "node"), rows=512)
    met = (stored(tiles).join(decoded, "node").groupBy("bucket", "low", "high")
           .applyInArrow(_compared(cosine), "a long, b long, links long"))
    met = stored(met)

    linked = met.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    found = components(met.select("a", "b")).select(F.col("node").alias("first"), "component")
    groups = distinct.select(F.col("node").alias("first"), "vector", "copies")
    groups = stored(groups.join(linked, "first", "left").join(found, "first", "left"))
    grouped = stored(table.join(groups, "vector", "left").select(
        "node", "key", F.coalesce("component", "first", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")))
    heads = group_heads(grouped.select("node", "key", "component"))
    return grouped.join(heads, "node").select(F.col("key").alias(key), "n_links", "component_id", "kept")


def _threshold(filters: int, cosine: float, shared: float) -> float:
    """The score above which two unit vectors at ``cosine`` have ``shared`` of ``filters`` in common on average."""
    x = np.linspace(0, 12, 6001)
    density = np.exp(-x * x / 2) / sqrt(2 * np.pi)

    def common(t: float) -> float:
        tail = np.array([erfc(v) / 2 for v in (t - cosine * x) / sqrt(2 * max(1e-9, 1 - cosine**2))])
        return filters * float(np.sum((density * tail)[x >= t])) * (x[1] - x[0])

    low, high = 0.0, 12.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if common(middle) > shared else (low, middle)
    return low


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, also where their squares would leave the range of doubles."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _decoded(words: int, threshold: float):
    """A function that lists, for each vector, the filters whose score reaches the threshold.

    A code word joins one of ``words`` random vectors for the first half of the rotated dimensions
    with one for the second half. Its score is the sum of both halves' scores, so only halves that
    can reach the threshold with the best other half are combined.
    """

    def code(size: int) -> np.ndarray:
        random = np.random.default_rng(size)
        half = np.arange(size) < (size + 1) // 2
        rotations = (np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(CODES))
        return np.stack([[(random.standard_normal((words, size)) * side) @ rotation for side in (half, ~half)] for rotation in rotations])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = []
            for value in batch["vector"]:
                size = len(value)
                if size not in codes:
                    codes[size] = code(size)
                scores = codes[size] @ unit(np.asarray(value, dtype=np.float64)[None])[0]
                found = []
                for number, (left, right) in enumerate(scores):
                    rows, columns = np.flatnonzero(left >= threshold - right.max()), np.flatnonzero(right >= threshold - left.max())
                    a, b = np.nonzero(left[rows, None] + right[columns] >= threshold)
                    found.append(((size * CODES + number) * words + rows[a]) * words + columns[b])
                lists.append(np.concatenate(found))
            yield batch.assign(filters=lists)

    return run


def _compared(cosine: float):
    """A function that counts the links of a tile's vectors and links each to its group's smallest.

    A pair counts only in the smallest of its common filters, so every link counts once.
    """

    def run(tile: pa.Table) -> pa.Table:
        node, part, copies = (tile[name].to_numpy() for name in ("node", "part", "copies"))
        vectors = unit(np.stack(tile["vector"].to_numpy()))
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        if tile["low"][0] != tile["high"][0]:
            linked &= part[:, None] != part
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            return pa.table({"a": node[:0], "b": node[:0], "links": copies[:0]})
        linked, node, copies = linked[np.ix_(some, some)], node[some], copies[some]
        bucket, filters = tile["bucket"][0].as_py(), tile["filters"].take(pa.array(some))
        earlier = [np.asarray(values.as_py()) for values in filters]
        linked &= shared_counts([values[values < bucket] for values in earlier]) == 0
        table = spanning(node, *np.nonzero(linked))
        target = dict(zip(table["a"].to_pylist(), table["b"].to_pylist(), strict=True))
        return pa.table({"a": node, "b": np.array([target.get(n, n) for n in node.tolist()]), "links": linked @ copies})

    return run
