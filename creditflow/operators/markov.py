"""Data-driven attribution: what each channel adds to the chance of a conversion.

All paths of users through the channels make up a Markov chain: paths that lead
to an order end in conversion, those of users who never order end in loss. A
channel's removal effect is the share of conversions that are lost when every step
into it ends in loss. Spark counts the steps between channels; only that
matrix, as many rows as there are channels, is solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.operators import journeys as J
from creditflow.operators.ranking import SpreadGroups

MOST_CHANNELS = 5_000
LEAST_EFFECT = 1e-9
SCHEMA = "channel string, removal_effect double, share double, attributed_revenue double"


def _with_next(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Add ``first``, ``last`` and the channel ``to`` of the path's next touch."""
    w = Window.partitionBy(key).orderBy(*order)
    none = lambda touch: touch.over(w).isNull()
    return rows.select("channel", "revenue", none(F.lag(F.lit(1))).alias("first"), none(F.lead(F.lit(1))).alias("last"),
                       F.lead("channel").over(w).alias("to"))


def _with_next_spread(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """``_with_next`` for paths of any length, each spread over many tasks."""
    placed = SpreadGroups([key], rows.sparkSession.sparkContext.defaultParallelism).rank(rows, order, "_place")
    after = placed.select(key, (F.col("_place") - 1).alias("_place"), F.col("channel").alias("to"), F.lit(False).alias("_more"))
    return placed.join(after, [key, "_place"], "left").select(
        "channel", "revenue", (F.col("_place") == 1).alias("first"), F.coalesce("_more", F.lit(True)).alias("last"), "to")


def path_steps(rows: DataFrame, key: str, order: list[Column], end: str) -> DataFrame:
    """How often each step is taken on the paths of ``key``, with the revenue of the paths.

    ``kind`` is ``start`` (into ``channel``), ``step`` (from ``channel`` to
    ``to``) or ``end`` for the last one. Rows flagged ``_hot`` belong to paths too
    long for one task.
    """
    if "_hot" in rows.columns:
        found = _with_next(rows.where(~F.col("_hot")), key, order).unionByName(
            _with_next_spread(rows.where("_hot"), key, order))
    else:
        found = _with_next(rows, key, order)
    counted = found.groupBy("channel", "to", "first", "last").agg(
        F.count("*").alias("steps"), F.sum("revenue").alias("revenue"))
    onward = counted.select(F.when(F.col("last"), end).otherwise("step").alias("kind"), "channel", "to", "steps",
                            F.lit(None).cast("decimal(32,2)").alias("revenue"))
    return onward.union(counted.where("first").select(F.lit("start"), "channel", F.lit(None), "steps", "revenue"))


def channel_steps(touchpoints: DataFrame, conversions: DataFrame, lookback_days: int = 30,
                  hot_user_rows: int = J.DEFAULT_HOT_USER_ROWS) -> DataFrame:
    """Steps of all paths: journeys before an order, and all touches of users without one."""
    spark = touchpoints.sparkSession
    heavy = J.hot_users(touchpoints, hot_user_rows).collect()  # bounded, see hot_users
    hot = spark.createDataFrame(heavy, "user_id string, _salts int")
    journeys = J.assemble_journeys(touchpoints, conversions, lookback_days, hot=hot)
    lost = (touchpoints.select("touchpoint_id", "user_id", "occurred_at", "channel")
            .join(conversions.select("user_id").distinct(), "user_id", "left_anti").withColumn("revenue", F.lit(None).cast("decimal(12,2)")))
    if heavy:
        lost = lost.join(F.broadcast(hot), "user_id", "left").withColumn("_hot", F.col("_salts").isNotNull()).drop("_salts")
    return path_steps(journeys, "conversion_id", [F.col("pos")], "conversion").union(
        path_steps(lost, "user_id", [F.col("occurred_at"), F.col("touchpoint_id")], "loss"))


def removal_effects(starts: np.ndarray, steps: np.ndarray, conversions: np.ndarray, losses: np.ndarray) -> np.ndarray:
    """Share of conversions lost without each channel, from the numbers of steps.

    ``steps[a, b]`` counts those from channel a to b. Without channel c the walks
    that reach it are lost: the chance to reach it, times the chance to convert from there.
    """
    leaving = steps.sum(axis=1) + conversions + losses
    visits = np.linalg.inv(np.eye(len(steps)) - steps / leaving[:, None])
    converting = visits @ (conversions / leaving)
    start = starts / starts.sum()
    reached = start @ visits / np.diag(visits)
    effects = reached * converting / (start @ converting)
    return np.where(effects < LEAST_EFFECT, 0.0, effects)


def markov_attribution(steps: DataFrame) -> DataFrame:
    """Removal effect, share and revenue of every channel, from ``channel_steps``.

    The shares add up to 1, the revenue to that of all journeys. Without
    journeys there are no rows.
    """
    spark = steps.sparkSession
    rows = steps.groupBy("kind", "channel", "to").agg(F.sum("steps").alias("steps"), F.sum("revenue").alias("revenue"))
    rows = rows.limit(MOST_CHANNELS ** 2).collect()  # one for each pair of channels
    channels = sorted({r.channel for r in rows}, key=lambda c: (c is None, c))
    if len(channels) > MOST_CHANNELS:
        raise ValueError(f"{len(channels)} channels are too many for one matrix")
    if not any(r.kind == "conversion" for r in rows):
        return spark.createDataFrame([], SCHEMA)
    place = {channel: n for n, channel in enumerate(channels)}
    counts = {kind: np.zeros(len(channels)) for kind in ("start", "conversion", "loss")}
    between = np.zeros((len(channels), len(channels)))
    for r in rows:
        if r.kind == "step":
            between[place[r.channel], place[r.to]] += r.steps
        else:
            counts[r.kind][place[r.channel]] += r.steps
    effects = removal_effects(counts["start"], between, counts["conversion"], counts["loss"])
    shares, revenue = effects / effects.sum(), float(sum(r.revenue or 0 for r in rows))
    return spark.createDataFrame(
        [(c, float(e), float(s), float(s * revenue)) for c, e, s in zip(channels, effects, shares)], SCHEMA)
