"""Whiten embeddings: uncorrelated components of unit variance.

Spark sums up the covariance of all different vectors. Its eigenvectors are found
in single precision, then corrected by matrix multiplications in extended
precision (Ogita and Aishima), which double the correct digits each time. Where
eigenvalues lie so close that the correction cannot tell their vectors apart, the
small problem within their common subspace is solved first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import new_work_dir

COMPONENTS = 16
STEPS_PER_UNIT = 64
ROUNDS = 20
LEAST_SHARE = 1e-12  # of the largest eigenvalue; below it a direction has no variance to scale


class Whitening(NamedTuple):
    """What ``fit_whitening`` finds: ``n`` different vectors, the whole number
    nearest to each entry's mean, what is left of the sums beyond it, unit eigenvectors
    (columns) with their eigenvalues, each one's share of all variance, and the
    largest difference between the whitened vectors' covariance and the identity."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.centre - self.rest / self.n) @ (self.components / np.sqrt(self.variances))


def _clusters(values: np.ndarray, near: float) -> list[np.ndarray]:
    """Numbers of eigenvalues that follow each other at most ``near`` apart."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > near) + 1
    return [part for part in np.split(order, cuts) if len(part) > 1]


def refined_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, from
    approximate eigenvectors, as exact as ``np.longdouble`` allows."""
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    size, last = np.linalg.norm(matrix.astype(float)), np.inf
    unit = np.finfo(np.longdouble).eps * size
    for _ in range(ROUNDS):
        r = np.eye(len(a), dtype=np.longdouble) - x.T @ x
        s = x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        # what still couples two vectors, apart from their not being orthogonal
        coupling = (s + s.T + r * (values + values[:, None])) / 2
        np.fill_diagonal(coupling, 0)
        # closer ones would turn rounding errors into changes that matter
        near = max(2 * (np.sqrt((coupling ** 2).sum()) + size * np.sqrt((r ** 2).sum())), 1e9 * unit)
        gap = values - values[:, None]
        close = np.abs(gap) <= near
        change = r / 2 + np.where(close, 0, coupling / np.where(close, 1, gap))
        x = x + x @ change
        mixed = [part for part in _clusters(values, near) if np.abs(coupling[np.ix_(part, part)]).max() > 4 * len(a) * unit]
        for part in mixed:
            inner = x[:, part].T @ (a @ x[:, part])
            inner = inner - np.eye(len(part)) * values[part].mean()  # what tells the close ones apart
            x[:, part] = x[:, part] @ np.linalg.eigh(inner.astype(float))[1]
        if not mixed and not unit / size < np.abs(change).max() < last / 2:  # only rounding errors are left
            break
        last = np.inf if mixed else np.abs(change).max()
    x = x / np.sqrt((x ** 2).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values)
    x = x[:, order]
    return values[order], x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])


def _steps(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("steps")
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure``, an array of fixed length, over all batches of vectors."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_steps(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["sums"])

    sums = vectors.mapInArrow(measured, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(
        F.sum("col").alias("total")).toArrow().sort_by("pos")  # as many rows as the covariance has entries
    return sums.column("total").to_numpy()


def on_grid(vectors: DataFrame, steps_per_unit: int = STEPS_PER_UNIT) -> DataFrame:
    """``vec_id`` and ``steps``: each entry in whole steps, rounded down.

    Vectors that are null or empty or hold null, NaN or infinite entries are
    left out, and so are those whose length isn't the most frequent one (of
    equally frequent lengths, the longest).
    """
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    whole = vectors.where((F.size("embedding") > 0) & F.forall("embedding", entry))
    usual = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("embedding") == (usual.length if usual else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps_per_unit)).alias("steps"))


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Eigenvectors of the covariance of all different vectors of ``on_grid``.

    Directions without variance are left out; without vectors, or if all are
    equal, the result is None. Entries are whole numbers, centred at whole
    numbers before they are multiplied, so the sums are exact.
    """
    spark, folder = points.sparkSession, new_work_dir(points.sparkSession, "whitening")
    points.select("steps").distinct().write.parquet(folder)
    different = spark.read.parquet(folder)
    n = different.count()
    if n < 2:
        return None
    centre = np.rint(_summed(different, lambda x: x.sum(axis=0)) / n)

    def moments(x: np.ndarray) -> np.ndarray:
        x = x - centre
        return np.concatenate([x.sum(axis=0), (x.T @ x).reshape(-1)])

    sums = _summed(different, moments)
    rest, products = sums[:len(centre)], sums[len(centre):].reshape(len(centre), -1).astype(np.longdouble)
    covariance = (products - np.outer(rest, rest.astype(np.longdouble)) / n) / n
    scale = np.abs(covariance).max()
    if not scale:
        return None
    rough = np.linalg.eigh((covariance / scale).astype(np.float32))[1]
    variances, vectors = refined_eigenvectors(covariance, rough)
    used = min(components, int((variances > LEAST_SHARE * variances[0]).sum()))
    found = Whitening(n, centre, rest, vectors[:, :used].astype(float), variances[:used].astype(float),
                      (variances[:used] / np.trace(covariance)).astype(float), 0.0)

    def white(x: np.ndarray) -> np.ndarray:
        y = found.project(x)
        return np.concatenate([y.sum(axis=0), (y.T @ y).reshape(-1)])

    sums = _summed(different, white) / n
    error = sums[used:].reshape(used, used) - np.outer(sums[:used], sums[:used]) - np.eye(used)
    return found._replace(identity_error=float(np.abs(error).max()))


def whitened(points: DataFrame, model: Whitening | None) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one entry for each component) of every row.

    ``deviation`` is the squared distance from the mean of the different
    vectors, times their number squared, in steps: a whole number, null where it
    exceeds a long. Without a model there are no rows.
    """
    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _steps(batch)
            away = model.n * (x - model.centre) - model.rest
            far = (away ** 2).sum(axis=1) >= 2.0 ** 63
            whole = np.where(far[:, None], 0, away).astype(np.int64)
            y = model.project(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((whole ** 2).sum(axis=1), mask=far),
                 pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1], pa.array(y.reshape(-1)))],
                names=["vec_id", "deviation", "whitened"])

    kind = points.schema["vec_id"].dataType.simpleString()
    return (points if model else points.limit(0)).mapInArrow(projected, f"vec_id {kind}, deviation long, whitened array<double>")
