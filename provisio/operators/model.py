"""The L2-penalised, class-weighted logistic PD model.

The model minimises ½‖β‖² + C·Σ wᵢ·lossᵢ with the intercept unpenalised.

The default solver is Newton's method run as Spark jobs. The training rows
are packed once into blocks, NumPy matrices of one Arrow batch each, which
Spark persists. Each iteration is one pass over the blocks that sums their
gradient, Hessian and loss; only these (d+1)² numbers reach the driver, which
solves the small Newton system. For the few dozen inputs of a scorecard this
converges to a gradient norm far below 1e-6 of the one at zero. The solver
starts at the optimum of a bounded sample that favours extreme rows, so a few
passes over all rows finish it. Sums are added up in a tree, so the driver's
share does not grow with the number of partitions.

``solver="lbfgs"`` uses MLlib's LogisticRegression instead, with λ = 1/(C·Σwᵢ)
(MLlib averages the loss over the weight total) and its own standardisation
off; it needs many more passes for the same precision.

Scoring is a Column expression with literal coefficients, so applying the
model needs no Python and no model broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import inf
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provisio import config as C


# Rows of the sample that gives the solver its start; the result doesn't depend on them.
SAMPLE_ROWS = 20_000


class ConvergenceError(RuntimeError):
    """The solver did not reach the requested precision."""


@dataclass(frozen=True)
class PDModel:
    features: list        # feature names, in model order
    columns: list         # columns of the scaled frame holding them
    coefficients: list
    intercept: float
    iterations: int = 0
    gradient_ratio: float | None = None   # ‖gradient‖ at the solution over ‖gradient‖ at zero

    def logit(self) -> Column:
        z = F.lit(self.intercept)
        for c, b in zip(self.columns, self.coefficients):
            z = z + F.col(c) * F.lit(float(b))
        return z

    def pd(self) -> Column:
        """Probability of default, 1 / (1 + e^(−z))."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))

    def coefficient_table(self, spark) -> DataFrame:
        rows = [(n, float(b)) for n, b in zip(self.features, self.coefficients)]
        rows.append(("(intercept)", float(self.intercept)))
        return spark.createDataFrame(rows, "FEATURE string, COEFFICIENT double")


def _weight_column(label: str, weights: dict) -> Column:
    w = None
    for k, v in weights.items():
        cond = F.col(label) == F.lit(k)
        w = F.when(cond, F.lit(float(v))) if w is None else w.when(cond, F.lit(float(v)))
    return w


def _packer() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that turns each batch into one row: a block of doubles as bytes.

    A block holds the labels, the weights, each input and a row of ones for the intercept, one after another.
    """
    def run(batches):
        for b in batches:
            if b.num_rows:
                columns = [c.to_numpy(zero_copy_only=False) for c in b.columns]
                block = np.vstack([*columns, np.ones(b.num_rows)])
                yield pa.RecordBatch.from_pydict({"block": pa.array([block.tobytes()], pa.binary())})
    return run


def _adder(theta: np.ndarray) -> Callable[[np.ndarray, bytes], np.ndarray]:
    """A function that adds the loss, gradient and Hessian of a block's rows at ``theta`` to earlier sums."""
    def run(sums, block):
        rows = np.frombuffer(block).reshape(len(theta) + 2, -1)
        y, w, x = rows[0], rows[1], rows[2:]
        z = theta @ x
        e = np.exp(-np.abs(z))      # at most 1, so nothing overflows
        p = np.where(z >= 0, 1.0, e) / (1.0 + e)
        loss = np.sum(w * (np.maximum(z, 0.0) + np.log1p(e) - y * z))
        hessian = (x * (w * e / (1.0 + e) ** 2)) @ x.T
        return sums + np.concatenate([[loss], x @ (w * (p - y)), hessian.ravel()])
    return run


def _sample(prepared: DataFrame) -> DataFrame:
    """About ``SAMPLE_ROWS`` rows at most, weighted to stand for all.

    Half of a row's chance grows with the square of its inputs. A few extreme rows bend the optimum;
    without them, the first steps over all rows overshoot, and each has to be halved many times.
    """
    size = reduce(add, (F.col(c) * F.col(c) for c in prepared.columns[2:]))
    rows, mean = prepared.agg(F.count(F.lit(1)), F.avg(size)).first()
    if rows <= SAMPLE_ROWS:
        return prepared
    share = (1 + size / F.lit(mean)) / 2 if 0 < mean < inf else F.lit(1.0)
    chance = F.least(F.lit(1.0), F.lit(SAMPLE_ROWS / rows) * share)
    return prepared.withColumn("_chance", chance).where(F.rand(0) < F.col("_chance")).withColumn("_w", F.col("_w") / F.col("_chance")).drop("_chance")


def _fitted(prepared: DataFrame, d: int, inverse_reg: float, max_iter: int, tol: float):
    """Newton's method over all rows, from the optimum of a sample of at most about ``SAMPLE_ROWS``."""
    def packed(rows: DataFrame) -> RDD:
        return rows.mapInArrow(_packer(), "block binary").rdd.map(lambda row: row[0])

    none = np.zeros(1 + (d + 1) + (d + 1) ** 2)
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sample = packed(_sample(prepared)).collect()
        # Each pass reads all rows, so they are kept in the form that the tasks calculate with.
        blocks = packed(prepared).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
    finally:
        prepared.unpersist()

    def sampled(theta: np.ndarray) -> np.ndarray:
        return reduce(_adder(theta), sample, none)

    theta, scale = np.zeros(d + 1), None
    try:
        theta, _, _ = _newton(sampled, theta, inverse_reg, max_iter, tol)
        scale = float(np.linalg.norm(inverse_reg * sampled(np.zeros(d + 1))[1:d + 2]))
    except (ConvergenceError, np.linalg.LinAlgError):
        pass  # such as a sample without defaults: all rows decide from the start
    try:
        return _newton(lambda at: blocks.treeAggregate(none, _adder(at), add), theta, inverse_reg, max_iter, tol, scale)
    finally:
        blocks.unpersist()


def _newton(sums: Callable[[np.ndarray], np.ndarray], theta: np.ndarray, inverse_reg: float, max_iter: int, tol: float, g0: float | None = None):
    """The optimum, the number of passes, and its gradient's norm over ``g0``, the norm at zero or else at the start."""
    d = len(theta) - 1
    penal = np.ones(d + 1)
    penal[-1] = 0.0          # the intercept is not penalised
    prev_obj, prev_theta, step = None, None, None
    for it in range(1, max_iter + 1):
        vec = sums(theta)
        loss, g, h = vec[0], vec[1:d + 2], vec[d + 2:].reshape(d + 1, d + 1)
        obj = 0.5 * float(np.sum(penal * theta ** 2)) + inverse_reg * loss
        grad = penal * theta + inverse_reg * g
        if g0 is None:
            g0 = float(np.linalg.norm(grad))
        if prev_obj is not None and obj > prev_obj + 1e-12 * abs(prev_obj):
            # Overshoot: halve the last step and evaluate again.
            step = step / 2.0
            theta = prev_theta + step
            continue
        ratio = float(np.linalg.norm(grad)) / g0 if g0 > 0 else 0.0
        if ratio <= tol:
            return theta, it, ratio
        hess = np.diag(penal) + inverse_reg * h
        step = -np.linalg.solve(hess, grad)
        prev_obj, prev_theta = obj, theta
        theta = theta + step
    raise ConvergenceError(f"Newton solver stopped after {max_iter} passes (gradient ratio {ratio:.3g})")


def fit_pd_model(train: DataFrame, columns: list, names: list, weights: dict, label: str = C.LABEL,
                 inverse_reg: float = C.INVERSE_REGULARISATION, max_iter: int = 100, tol: float = 1e-10,
                 solver: str = "newton") -> PDModel:
    """Fit on the scaled training rows; ``weights`` maps each label value to its row weight."""
    prepared = train.select(F.col(label).cast("double").alias("_y"), _weight_column(label, weights).alias("_w"),
                            *[F.col(c).cast("double") for c in columns])
    if solver == "lbfgs":
        return _fit_mllib(prepared, columns, names, inverse_reg, max_iter=C.MAX_ITER)
    theta, iters, ratio = _fitted(prepared, len(columns), inverse_reg, max_iter, tol)
    return PDModel(list(names), list(columns), [float(b) for b in theta[:-1]], float(theta[-1]), iters, ratio)


def _fit_mllib(prepared: DataFrame, columns: list, names: list, inverse_reg: float, max_iter: int) -> PDModel:
    total_weight = prepared.agg(F.sum("_w")).first()[0]
    assembled = VectorAssembler(inputCols=list(columns), outputCol="_x", handleInvalid="error").transform(prepared)
    assembled = assembled.select("_y", "_w", "_x").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(featuresCol="_x", labelCol="_y", weightCol="_w",
                                regParam=1.0 / (inverse_reg * total_weight), elasticNetParam=0.0,
                                standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-12,
                                family="binomial")
        m = lr.fit(assembled)
        iters = m.summary.totalIterations if m.hasSummary else 0
        return PDModel(list(names), list(columns), [float(b) for b in m.coefficients], float(m.intercept), iters)
    finally:
        assembled.unpersist()


def score(df: DataFrame, model: PDModel, keep=None) -> DataFrame:
    """``df``'s ``keep`` columns plus ``PD``."""
    keep = [c for c in df.columns if c not in set(model.columns)] if keep is None else list(keep)
    return df.select(*keep, model.pd().alias("PD"))
