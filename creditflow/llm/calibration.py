"""Turns raw classifier margins into probabilities by isotonic regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Calibration(NamedTuple):
    """Probability as a non-decreasing function of the margin, straight
    between the knots and flat outside them."""

    margins: np.ndarray
    probabilities: np.ndarray

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(margin, self.margins, self.probabilities), 0.0, 1.0)

    def margin(self, probability: float) -> float:
        """The lowest margin with at least this probability; infinite if none has."""
        at = int(np.searchsorted(self.probabilities, probability))
        if at in (0, len(self.probabilities)):
            return float("-inf" if at == 0 else "inf")
        low, high = self.probabilities[at - 1:at + 1]
        start, end = self.margins[at - 1:at + 1]
        return float(start + (end - start) * (probability - low) / (high - low))


def fit_calibration(scored: DataFrame) -> Calibration:
    """Fit on columns ``margin`` and ``label`` of rows the classifier has not
    seen. Knots are rounded to two decimals of the margin, which bounds their
    number; without rows the logistic function is used."""
    rows = scored.groupBy(F.round("margin", 2).alias("margin")).agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("rows"))
    if rows.isEmpty():
        knots = np.linspace(-10, 10, 401)
        return Calibration(knots, 1 / (1 + np.exp(-knots)))
    model = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="rows").fit(rows)
    return Calibration(np.array(model.boundaries), np.array(model.predictions))
