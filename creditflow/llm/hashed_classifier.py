"""Logistic regression on hashed n-grams, scored in Arrow batches.

A *feature family* turns a slice of a text column into buckets: one bucket
number per n-gram, and where each document's n-grams begin. A document's
feature is the share of its n-grams that fall into a bucket, so its margin is
the mean weight of its n-grams and long texts need no special care.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.llm import text_arrays as A
from creditflow.llm.calibration import Calibration, fit_calibration

BITS = 13
BUCKETS = 1 << BITS

Family = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_buckets(size: int) -> Family:
    """Runs of ``size`` words."""
    def family(data, bounds):
        starts, ends, first = A.word_spans(data, bounds)
        at, hashes = A.windows(A.span_hashes(data, starts, ends), first, size)
        return (hashes >> np.uint64(64 - BITS)).astype(np.int32), np.searchsorted(at, first)
    return family


def byte_buckets(size: int) -> Family:
    """Runs of ``size`` (up to 4) UTF-8 bytes, so of characters in Latin text."""
    def family(data, bounds):
        packed = np.zeros(max(len(data) - size + 1, 0), np.uint32)
        for step in range(size):
            packed |= data[step:step + len(packed)].astype(np.uint32) << np.uint32(8 * step)
        buckets = ((packed * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int32)
        whole = np.ones(len(packed), bool)  # n-grams that cross into the next document go
        for step in range(1, size):
            edge = bounds[1:-1] - step
            whole[edge[(edge >= 0) & (edge < len(packed))]] = False
        if whole.all():
            return buckets, np.minimum(bounds, len(packed))
        at = np.flatnonzero(whole)
        return buckets[at], np.searchsorted(at, bounds)
    return family


class HashedModel(NamedTuple):
    """Column and family of each block of weights, and the calibration."""

    families: Sequence[tuple[str, Family]]
    weights: np.ndarray
    intercept: float
    calibration: Calibration | None

    def margins(self, column: str, text: A.TextSlice) -> np.ndarray:
        """What one column's n-grams add to the margin of its documents."""
        total = np.zeros(text.last - text.first)
        for number, (name, family) in enumerate(self.families):
            if name == column:
                buckets, first = family(text.data, text.bounds)
                weights = self.weights[number * BUCKETS:(number + 1) * BUCKETS]
                total += A.sums_between(weights[buckets], first) / np.maximum(np.diff(first), 1)
        return total

    def batch_margins(self, batch: pa.RecordBatch) -> np.ndarray:
        total = np.full(batch.num_rows, self.intercept)
        for column in dict.fromkeys(name for name, _ in self.families):
            for text in A.text_slices(batch.column(column)):
                total[text.first:text.last] += self.margins(column, text)
        return total


def _features(batch: pa.RecordBatch, families: Sequence[tuple[str, Family]]) -> pa.Array:
    """A sparse vector of bucket shares for each row."""
    keys, shares = [], []
    for number, (name, family) in enumerate(families):
        for text in A.text_slices(batch.column(name)):
            buckets, first = family(text.data, text.bounds)
            counts = np.diff(first)
            row = np.repeat(np.arange(text.first, text.last), counts)
            found, times = np.unique(row * (len(families) * BUCKETS) + number * BUCKETS + buckets,
                                     return_counts=True)
            keys.append(found)
            shares.append(times / counts[found // (len(families) * BUCKETS) - text.first])
    key, share = np.concatenate(keys), np.concatenate(shares)
    order = np.argsort(key, kind="stable")
    key, share = key[order], share[order]
    width = len(families) * BUCKETS
    first = pa.array(np.searchsorted(key, np.arange(batch.num_rows + 1) * width), pa.int32())
    rows = batch.num_rows
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(rows, np.int8)), pa.array(np.full(rows, width, np.int32)),
         pa.ListArray.from_arrays(first, pa.array((key % width).astype(np.int32))),
         pa.ListArray.from_arrays(first, pa.array(share))],
        names=["type", "size", "indices", "values"])


def fit(rows: DataFrame, families: Sequence[tuple[str, Family]], regularisation: float = 1e-4,
        rounds: int = 25) -> HashedModel:
    """Fit on a bounded frame with column ``label`` and the named text columns.

    A fifth of the rows, chosen by hash, is held back for the calibration.
    When only one label occurs there is nothing to learn: every weight is 0
    and the probability is that label's.
    """
    columns = list(dict.fromkeys(name for name, _ in families))
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("held", T.BooleanType()),
                           T.StructField("features", VectorUDT())])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), batch.column("held"), _features(batch, families)],
                    names=["label", "held", "features"])

    held = F.abs(F.xxhash64(*columns)) % 5 == 0
    table = rows.select("label", held.alias("held"), *columns).mapInArrow(vectors, schema).persist()
    try:
        share = table.where("NOT held").agg(F.avg("label")).first()[0]
        if share is None or share in (0.0, 1.0):
            flat = Calibration(np.zeros(1), np.full(1, 0.5 if share is None else share))
            return HashedModel(families, np.zeros(len(families) * BUCKETS), 0.0, flat)
        model = LogisticRegression(regParam=regularisation, maxIter=rounds).fit(table.where("NOT held"))
        weights, intercept = model.coefficients.toArray(), float(model.intercept)
        scored = model.transform(table.where("held")).select(
            "label", vector_to_array("rawPrediction")[1].alias("margin"))
        return HashedModel(families, weights, intercept, fit_calibration(scored))
    finally:
        table.unpersist()
