"""Whitening of vectors along their main directions, found by Chebyshev-filtered subspace iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.llm.store import stored
from provisio.llm.vectors import matrix, with_whole_vectors

_BLOCK = 4_096
_SPARE, _DEGREE, _CYCLES = 28, 10, 60
_EXACT = 1e-13


@dataclass(frozen=True)
class Whitening:
    """Main directions of distinct vectors: how many there are, their sums, and for each component its
    unit direction (a column), variance and share of the total variance; ``identity_error`` is the
    largest deviation of the whitened vectors' covariance from the identity."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    identity_error: float


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``vector`` in matrices of at most ``_BLOCK`` rows, as bytes, to be read again and again."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _BLOCK):
                part = pa.chunked_array([batch["vector"].slice(low, _BLOCK)])
                yield pa.RecordBatch.from_arrays([pa.array([matrix(part, width).tobytes()])], names=["block"])

    return stored(vectors.mapInArrow(packed, "block binary"))


def _summed(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all blocks; each task adds up its own, and only the total reaches the driver."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch["block"]:
                part = measure(np.frombuffer(value.as_buffer(), dtype=np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    number = "long" if measure(np.zeros((0, width), dtype=np.int64)).dtype == np.int64 else "double"
    rows = blocks.mapInArrow(measured, f"place long, value {number}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("place")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, vector: str, components: int = 4) -> Whitening | None:
    """The directions of largest variance among the distinct vectors of whole numbers; None if there are no vectors.

    A block of directions is multiplied by the covariance in passes over the centred vectors, which
    stay distributed. A Chebyshev polynomial of the covariance damps all variances up to the smallest
    in the block; after orthogonalisation, Rayleigh-Ritz takes the best directions within the block. This goes on until every
    wanted direction is certified: multiplied by the covariance, it differs from its own multiple by
    no more than rounding does. Shorter vectors count as ending in zeros.
    """
    distinct = vectors.select(F.col(vector).alias("vector")).distinct()
    width = vectors.agg(F.max(F.size(vector))).first()[0]
    if not width:
        return None
    blocks = _blocks(distinct, width)
    count, *sums = _summed(blocks, width, lambda x: np.append(len(x), x.sum(axis=0))).tolist()
    mean = np.array([total / count for total in sums])
    trace = float(_summed(blocks, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / count

    def times_covariance(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()

        return _summed(blocks, width, product).reshape(block.shape) / count

    wanted = min(components, width)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, components + _SPARE))))[0]
    for _ in range(_CYCLES):
        image = times_covariance(basis)
        small = basis.T @ image
        variances, turn = np.linalg.eigh((small + small.T) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        errors = np.linalg.norm(image - basis * variances, axis=0)[:wanted]
        if errors.max() <= _EXACT * max(trace, 1e-300):
            break
        basis = np.linalg.qr(_damped(times_covariance, basis, image, max(variances[-1], 1e-6 * variances[0])))[0]
    else:
        raise ArithmeticError(f"main directions are not certain after {_CYCLES} rounds: {errors.tolist()}")

    directions, variances = basis[:, :wanted], np.maximum(variances[:wanted], 0)
    variances[variances <= _EXACT * trace] = 0
    scaled = directions / np.sqrt(np.where(variances > 0, variances, np.inf))

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    moments = _summed(blocks, width, spread) / count
    centre = moments[wanted**2 :]
    covariance = moments[: wanted**2].reshape(wanted, wanted) - np.outer(centre, centre)
    error = float(np.abs(covariance - np.diag((variances > 0).astype(float))).max())
    return Whitening(count, np.array(sums), directions, variances, variances / trace if trace else variances, error)


def _damped(times: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, image: np.ndarray, limit: float) -> np.ndarray:
    """The Chebyshev polynomial of degree ``_DEGREE`` of a matrix, times ``basis``; it is small from 0 to ``limit`` and grows fast above.

    ``image`` is the matrix times ``basis``. Every step is scaled so that the numbers stay in range.
    """
    half = limit / 2
    before, now = basis, image / half - basis
    for _ in range(_DEGREE - 1):
        before, now = now, 2 * (times(now) / half - now) - before
        size = np.abs(now).max()
        before, now = before / size, now / size
    return now


def whitened(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``rows`` with ``deviation`` and ``whitened`` for each vector of whole numbers.

    ``deviation`` is the squared distance of ``count`` times the vector from ``sums``, exact, or null beyond the range of a
    long. ``whitened`` has a number for each component: the centred vector along its direction, in
    standard deviations; null for a component without variance.
    """
    mean, width = model.sums / model.count, len(model.sums)
    flat = model.variances == 0
    scaled = model.directions / np.sqrt(np.where(flat, 1, model.variances))

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(values: pd.Series) -> pd.DataFrame:
        x = matrix(pa.chunked_array([pa.array(values, pa.list_(pa.int64()))]), width)
        apart = model.count * x - model.sums
        fits = ((model.count * x.astype(np.float64) - model.sums) ** 2).sum(axis=1) < 2.0**63 * 0.999999
        white = ((x - mean) @ scaled).astype(object)
        white[:, flat] = None
        return pd.DataFrame({"deviation": pd.Series((apart**2).sum(axis=1)).astype("Int64").where(fits), "whitened": list(white)})

    return rows.withColumn("white", project(vector)).select(*rows.columns, "white.deviation", "white.whitened")


def whitened_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """A row for each row of ``rows`` and component: its coordinate among all vectors, with variance one.

    Components are first replaced by the floor of ``scale`` times them. Directions are those of
    ``fit_whitening`` over the distinct vectors, so copies don't count. Returns the key, ``component`` from 1 by falling variance,
    ``n`` (distinct vectors), ``deviation``, ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error``, as in ``Whitening`` and ``whitened``.

    Rows whose vector is null or holds null or non-finite components are left out, so an empty table gives no rows.
    Rows that repeat a key, or have none, each have their own result.
    """
    table = stored(with_whole_vectors(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector", scale))
    model = fit_whitening(table, "vector", components)
    if model is None:
        model = Whitening(0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    shares = F.array(*map(F.lit, model.shares.tolist())).cast("array<double>")
    found = whitened(table, "vector", model).select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
