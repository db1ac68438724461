"""Approximate reach and distribution figures for reporting at scale.

Sketch-based aggregates (HyperLogLog++ and Greenwald-Khanna quantiles) merge
partial results across tasks, so no group is ever collected in one place.
Small groups get exact answers where an estimate would be visibly off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT_BELOW = 100
QUANTILE_ACCURACY = 10_000  # relative rank error 1e-4, far inside 1%


def approx_distinct_users_by_channel(touchpoints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Touches and (approximate) distinct users per stored channel.

    The HyperLogLog++ estimate is replaced by an exact distinct count for the
    channels whose estimate is small; only those channels' rows take the
    exact (shuffling) path, and their distinct user sets are small by
    definition.
    """
    est = (touchpoints.groupBy("channel")
           .agg(F.count(F.lit(1)).alias("touchpoints"),
                F.approx_count_distinct("user_id", rsd).alias("_approx")))
    small = est.where(F.col("_approx") < 2 * EXACT_BELOW).select("channel")
    exact = (touchpoints.select("channel", "user_id").join(small, "channel", "left_semi")
             .groupBy("channel").agg(F.count_distinct("user_id").alias("_exact")))
    return (est.join(exact, "channel", "left")
            .select("channel", "touchpoints",
                    F.coalesce("_exact", "_approx").cast("double").alias("users"))
            .orderBy("channel"))


def approx_journey_length_quantiles(journeys: DataFrame) -> DataFrame:
    sizes = journeys.where(F.col("pos") == 1).select("n")
    return sizes.agg(
        F.count(F.lit(1)).alias("journeys"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
        F.max("n").alias("max_n")).select(
        "journeys", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"), F.col("max_n").cast("int").alias("max_n"))


def approx_time_to_convert_quantiles(journeys: DataFrame) -> DataFrame:
    firsts = journeys.where(F.col("pos") == 1).select("channel", "hours_before")
    return (firsts.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("journeys"),
                 F.percentile_approx("hours_before", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
            .select("channel", "journeys", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"))
            .orderBy("channel"))
