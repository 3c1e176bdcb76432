"""Packing documents into token sequences along a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.llm.hilbert import hilbert_index
from provisio.llm.store import stored
from provisio.llm.tokens import tokenizer_file, word_ids

_HASHED, _DIMENSIONS, _BITS = 512, 3, 10
_PARTITION_IDS = 4_000_000


def curve_keys(counts: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents, given hashed token counts in rows.

    The logarithms of the counts are centred, scaled to length one and projected on a few fixed
    random directions; documents with similar words get near keys.
    """
    vectors = np.log1p(counts)
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    directions = np.random.default_rng(7).standard_normal((_HASHED, _DIMENSIONS))
    cells = (1 + np.tanh(vectors @ directions)) / 2 * (1 << _BITS)
    return hilbert_index(np.clip(cells, 0, (1 << _BITS) - 1).astype(np.int64), _BITS)


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 1024, end_id: int = 0,
         tokenizer: str | None = None) -> DataFrame:
    """Cut the token ids of all documents into sequences of ``length``, similar documents together.

    A document is the ids of its whole text and then ``end_id``; null counts as empty. Documents
    are sorted by the Hilbert key of their hashed words and laid end to end, so a sequence is full
    unless it is the last of a partition. Returns a row for each piece of a document in a sequence:
    the key, ``start`` (ids of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Rows that repeat a key are packed each on its own. Write the result once and read it from
    there: Spark may draw partitions anew when it computes the result again.
    """
    path = tokenizer_file(tokenizer)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(path)
        end = np.array([end_id], dtype="<u2").tobytes()
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.iloc[low : low + 256]
                ids = [encoder.of(value) + end for value in part["text"]]
                counts = np.stack([np.bincount(np.frombuffer(value, "<u2")[:-1] % _HASHED, minlength=_HASHED) for value in ids])
                yield pd.DataFrame({"key": part["key"], "curve": curve_keys(counts), "size": counts.sum(axis=1) + 1, "ids": ids})

    key_type = docs.schema[key].dataType.simpleString()
    tokens = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                    .mapInPandas(encoded, f"key {key_type}, curve long, size long, ids binary"))
    order = ["curve", "key", F.crc32("ids")]
    # Large partitions, as each may leave a part-filled sequence.
    partitions = 1 + (tokens.agg(F.sum("size")).first()[0] or 0) // _PARTITION_IDS
    ranged = tokens.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    pieces = ranged.select("key", "ids", F.spark_partition_id().cast("long").alias("part")).mapInArrow(
        _cut(length), f"key {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("key", key)


def _cut(length: int):
    """A function that lays documents end to end and cuts them where a sequence is full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = 0
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                docs = batch.slice(low, 256)
                owner, columns, pieces = [], [], []
                for at, value in enumerate(docs["ids"]):
                    ids = np.frombuffer(value.as_buffer(), "<u2")
                    ends = np.append(np.arange(length - filled % length, len(ids), length), len(ids))
                    starts = np.append(0, ends[:-1])
                    owner.append(np.full(len(starts), at))
                    columns.append((starts, ends - starts, np.full(len(starts), len(ids)), filled + starts))
                    data = ids.astype("<u4").tobytes()
                    pieces += [data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)]
                    filled += len(ids)
                owner = np.concatenate(owner)
                start, size, total, place = (np.concatenate(column) for column in zip(*columns, strict=True))
                first = docs["part"][0].as_py() << 32
                yield pa.RecordBatch.from_arrays(
                    [docs["key"].take(pa.array(owner)), pa.array(start), pa.array(size), pa.array(pieces, pa.binary()),
                     pa.array(total), pa.array(first + place // length), pa.array(place % length)],
                    names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return run
