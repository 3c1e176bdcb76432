"""Near copies of documents: ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.llm.components import components, group_heads
from provisio.llm.probminhash import probminhash
from provisio.llm.shingles import word_shingles
from provisio.llm.store import stored, with_results
from provisio.llm.tiles import tiled

_COLUMNS = 8192


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.8,
                bands: int = 24, band_registers: int = 6) -> DataFrame:
    """``docs`` with ``component_id``, the smallest key of its group of near copies, and ``kept``.

    Two texts are linked if the Jaccard similarity of their sets of ``width``-word shingles is
    ``similarity`` or more; groups are the connected components of links. Candidates share a band
    of a ProbMinHash signature, in which every distinct shingle weighs the same, as it does in the
    similarity; every two texts of a band's bucket are then compared exactly. With the default bands a pair at 0.8 is a
    candidate with a probability of over 0.999.

    Equal texts are one candidate, and always one group. Null texts and texts without words are
    linked only to rows with the same text, null to none. ``kept`` is true for one row of each
    group: the one with the smallest key, of equal keys any one. Null keys come last. Columns of
    ``docs`` named like a result are replaced.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("node")))
    key_col, text_col = F.col("row")[key], F.col("row")[text]
    digest = F.when(text_col.isNull(), F.col("node").cast("string")).otherwise(F.sha2(text_col, 256))
    copies = stored(rows.select("node", digest.alias("digest"), key_col.alias("key")))
    groups = stored(copies.groupBy("digest").agg(F.min("node").alias("first")))
    signed = stored(rows.select("node", text_col.alias("text")).mapInPandas(
        _banded(width, bands, band_registers), "node long, bytes long, buckets array<long>"))
    members = signed.join(groups.select(F.col("first").alias("node")), "node", "left_semi").select("node", "bytes", F.explode("buckets").alias("bucket"))
    tiles = stored(tiled(members, rows=256, megabytes=8).select("node", "bucket", "low", "high", "part"))
    compared = (tiles.join(_possible(rows.select("node", text_col.alias("text")), tiles), "node")
                .groupBy("bucket", "low", "high").applyInArrow(_linked(width, similarity), "a long, b long"))
    found = stored(components(compared))

    grouped = (copies.join(groups, "digest").join(found, F.col("first") == found["node"], "left")
               .select(copies["node"], "key", F.coalesce("component", "first").alias("component")))
    joined = rows.join(group_heads(grouped), "node")
    return with_results(joined, "row", {"component_id": F.col("component_id"), "kept": F.col("kept")})


def _possible(texts: DataFrame, tiles: DataFrame) -> DataFrame:
    """``texts`` without most of those that are in no tile, so that the join with ``tiles`` moves fewer.

    Every node sets one bit of a table of 2**26. The table has at most 2**20 rows of 64 bits, so it
    can be broadcast at any size of the input; the more nodes set bits, the fewer texts it spares.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(1 << 26))
    word, bit = F.shiftright(place, 6).cast("int"), place.bitwiseAND(63).cast("int")
    marks = (tiles.select(word.alias("word"), bit.alias("bit")).groupBy("word")
             .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    return (texts.withColumn("word", word).join(F.broadcast(marks), "word")
            .where(F.getbit("bits", bit) == 1).select(texts.columns))


def _banded(width: int, bands: int, band_registers: int):
    """A function that gives each text one bucket per band."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low : low + 500]
                sets = [np.unique(word_shingles(text, width)) for text in part["text"]]
                sizes = np.array([len(keys) for keys in sets])
                signature = probminhash(np.concatenate(sets), np.ones(sizes.sum()),
                                        np.repeat(np.arange(len(sets)), sizes), len(sets), bands * band_registers)
                filled = sizes > 0
                signature = signature[filled].reshape(-1, bands, band_registers)
                powers = np.full(band_registers, 0x9E3779B97F4A7C15, dtype=np.uint64)
                buckets = (signature * np.multiply.accumulate(powers)).sum(axis=2, dtype=np.uint64)
                buckets = buckets * np.uint64(64) + np.arange(bands, dtype=np.uint64)
                yield pd.DataFrame({"node": part["node"].to_numpy()[filled],
                                    "bytes": part["text"].str.len().to_numpy()[filled].astype(np.int64),
                                    "buckets": list(buckets.view(np.int64))})

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` (distinct values each) have in common."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = counts > 1
    columns, used = np.cumsum(repeated)[places] - 1, repeated[places]
    owners, columns = owners[used], columns[used]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(repeated.sum()), _COLUMNS):
        first, last = np.searchsorted(columns, [low, low + _COLUMNS])
        holds = np.zeros((len(sets), int(columns[last - 1]) - low + 1), dtype=np.float32)
        holds[owners[first:last], columns[first:last] - low] = 1
        shared += holds @ holds.T
    return shared


def _linked(width: int, similarity: float):
    """A function that links similar texts of a tile, each to its smallest similar one."""

    def run(tile: pa.Table) -> pa.Table:
        node, part = tile["node"].to_numpy(), tile["part"].to_numpy()
        sets = [np.unique(word_shingles(text, width)) for text in tile["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        shared = shared_counts(sets)
        similar = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
        if tile["low"][0] != tile["high"][0]:
            similar &= part[:, None] != part
        a, b = np.nonzero(similar)
        return spanning(node, a, b)

    return run


def spanning(node: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Links ``(a, b)`` that join the same nodes as the links between positions ``a`` and ``b``, at most one a node."""
    label = np.arange(len(node))
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    joined = label != np.arange(len(node))
    return pa.table({"a": node[joined], "b": node[label[joined]]})
