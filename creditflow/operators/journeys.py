"""Journey assembly: the interval join of conversions and touchpoints.

A journey is a conversion plus every touchpoint of the same user that
happened inside the lookback window ``[conversion - lookback, conversion]``
(both ends included, microsecond precision). A touchpoint may belong to
several journeys. Touches inside a journey are ordered by
``(occurred_at, touchpoint_id)``.

Scale notes
-----------
The join is an equi-join on ``user_id`` plus a range predicate. Joining on
``user_id`` alone would put all of a heavy user's touches and conversions in
one task, so the equi-key is ``(user_id, bin, salt)``:

* touches fall in exactly one time bin; a conversion is replicated to every
  bin its window overlaps (two bins when the bin is as wide as the lookback);
* users holding more than ``hot_user_rows`` touches get one-day bins and
  their touches are additionally salted over ``ceil(rows / hot_user_rows)``
  buckets, each of their conversion replicas being copied to every salt.

The hot-user table has at most ``max_hot_users`` rows by construction (the
threshold is raised until that holds), so broadcasting it is safe. Every
(conversion, touch) pair is produced exactly once because a touch has one
(bin, salt) and a conversion one replica per (bin, salt).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.operators.ranking import SpreadGroups, WindowGroups

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000

DEFAULT_HOT_USER_ROWS = 1_000_000
DEFAULT_MAX_HOT_USERS = 10_000


def _micros(col: str | Column) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def hot_users(touchpoints: DataFrame, hot_user_rows: int = DEFAULT_HOT_USER_ROWS,
              max_hot_users: int = DEFAULT_MAX_HOT_USERS,
              total_rows: int | None = None) -> DataFrame:
    """Users whose touch count exceeds the hot threshold, with their salt count.

    The threshold is at least ``total_rows / max_hot_users`` so the result can
    never exceed ``max_hot_users`` rows and may be broadcast.
    """
    if total_rows is None:
        total_rows = touchpoints.count()
    threshold = max(int(hot_user_rows), -(-int(total_rows) // int(max_hot_users)), 1)
    return (touchpoints.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > threshold)
            .select("user_id",
                    F.ceil(F.col("_rows") / F.lit(threshold)).cast("int").alias("_salts")))


def journey_pairs(touchpoints: DataFrame, conversions: DataFrame, lookback_days: int = 30,
                  hot_user_rows: int = DEFAULT_HOT_USER_ROWS,
                  max_hot_users: int = DEFAULT_MAX_HOT_USERS,
                  hot: DataFrame | None = None) -> DataFrame:
    """Every (conversion, touch) pair of the same user inside the lookback.

    Columns: conversion_id, user_id, conv_at, revenue, touchpoint_id,
    occurred_at, channel (touch columns keep their names).
    """
    lookback_micros = int(lookback_days) * DAY_MICROS
    if hot is None:
        hot = hot_users(touchpoints, hot_user_rows, max_hot_users)
    hot = F.broadcast(hot)

    touch_cols = ["touchpoint_id", "user_id", "occurred_at", "channel"]
    more = [c for c in ("campaign_id", "touch_type") if c in touchpoints.columns]
    touch_cols += more
    t = touchpoints.select(*touch_cols).join(hot, "user_id", "left")
    t_width = F.when(F.col("_salts").isNull(), F.lit(lookback_micros)).otherwise(F.lit(DAY_MICROS))
    t = t.select(
        *touch_cols,
        F.floor(_micros("occurred_at") / t_width).alias("_bin"),
        F.when(F.col("_salts").isNull(), F.lit(0))
         .otherwise(F.pmod(F.xxhash64("touchpoint_id"), F.col("_salts")).cast("int"))
         .alias("_salt"))

    c = (conversions.select("conversion_id", "user_id", F.col("occurred_at").alias("conv_at"),
                            "revenue")
         .join(hot, "user_id", "left"))
    c_width = F.when(F.col("_salts").isNull(), F.lit(lookback_micros)).otherwise(F.lit(DAY_MICROS))
    conv_micros = _micros("conv_at")
    c = (c.withColumn("_bin", F.explode(F.sequence(
            F.floor((conv_micros - F.lit(lookback_micros)) / c_width),
            F.floor(conv_micros / c_width))))
         .withColumn("_salt", F.explode(F.sequence(
             F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
         .withColumn("_hot", F.col("_salts").isNotNull())
         .drop("_salts"))

    window_start = F.col("conv_at") - F.make_dt_interval(F.lit(int(lookback_days)))
    pairs = c.join(
        t,
        (c["user_id"] == t["user_id"]) & (c["_bin"] == t["_bin"]) & (c["_salt"] == t["_salt"])
        & (t["occurred_at"] >= window_start) & (t["occurred_at"] <= c["conv_at"]),
        "inner")
    return pairs.select("conversion_id", c["user_id"], "conv_at", "revenue",
                        "touchpoint_id", "occurred_at", "channel",
                        *more, "_hot")


def _positions(pairs: DataFrame, groups) -> DataFrame:
    ranked = groups.rank(pairs, [F.col("occurred_at"), F.col("touchpoint_id")], "pos")
    sized = groups.totals(ranked, {"n": F.count(F.lit(1))})
    return sized.select(
        "conversion_id", "touchpoint_id", "user_id", "pos",
        F.col("n").cast("int").alias("n"),
        ((_micros("conv_at") - _micros("occurred_at")) / F.lit(float(HOUR_MICROS)))
        .alias("hours_before"),
        *[c for c in pairs.columns if c in ("channel", "campaign_id", "touch_type")],
        "occurred_at", "conv_at", "revenue")


def assemble_journeys(touchpoints: DataFrame, conversions: DataFrame, lookback_days: int = 30,
                      hot_user_rows: int = DEFAULT_HOT_USER_ROWS,
                      max_hot_users: int = DEFAULT_MAX_HOT_USERS,
                      hot: DataFrame | None = None) -> DataFrame:
    """Journey rows with ``pos`` (1-based), ``n`` and fractional ``hours_before``.

    Besides the published columns (conversion_id, touchpoint_id, user_id, pos,
    n, hours_before, channel) the frame keeps campaign_id and touch_type (when the
    touches have them), conv_at, revenue and occurred_at for the models and rollups.

    A journey of an ordinary user has at most ``hot_user_rows`` touches and
    is ranked with a window in one task. When heavy users exist, their
    journeys (which may be arbitrarily long) are ranked spread over many
    tasks and the frame gains a ``_hot`` flag telling the models which rows
    need the spread computation.
    """
    if hot is None:
        hot = hot_users(touchpoints, hot_user_rows, max_hot_users)
    # at most max_hot_users rows by construction: fetched once, then used as
    # a literal lookup table in both join sides
    spark = touchpoints.sparkSession
    heavy_users = hot.collect()
    hot = spark.createDataFrame(heavy_users, "user_id string, _salts int")
    pairs = journey_pairs(touchpoints, conversions, lookback_days, hot_user_rows,
                          max_hot_users, hot)
    if not heavy_users:
        return _positions(pairs.drop("_hot"), WindowGroups(["conversion_id"]))
    width = pairs.sparkSession.sparkContext.defaultParallelism
    light = _positions(pairs.where(~F.col("_hot")), WindowGroups(["conversion_id"]))
    heavy = _positions(pairs.where(F.col("_hot")), SpreadGroups(["conversion_id"], width))
    return (light.withColumn("_hot", F.lit(False))
            .unionByName(heavy.withColumn("_hot", F.lit(True))))


JOURNEY_COLUMNS = ("conversion_id", "touchpoint_id", "user_id", "pos", "n", "hours_before",
                   "channel")


def empty_journeys(conversions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Conversions with no touch of the same user inside the lookback."""
    return (conversions.select("conversion_id", "user_id", "occurred_at", "revenue")
            .join(journeys.select("conversion_id").distinct(), "conversion_id", "left_anti"))


# DuckDB text of the journey join, shared by the reference queries of this
# package: every pair of the same user inside the 30-day window with its
# position, size and hours before the conversion.
JOURNEYS_SQL = """
SELECT c.conversion_id, t.touchpoint_id, c.user_id,
       CAST(row_number() OVER (PARTITION BY c.conversion_id
                               ORDER BY t.occurred_at, t.touchpoint_id) AS INTEGER) AS pos,
       CAST(count(*) OVER (PARTITION BY c.conversion_id) AS INTEGER) AS n,
       (epoch_us(c.occurred_at) - epoch_us(t.occurred_at)) / 3600000000.0 AS hours_before,
       t.channel, t.occurred_at, c.occurred_at AS conv_at, c.revenue
FROM conversions c
JOIN touchpoints t
  ON t.user_id = c.user_id
 AND t.occurred_at >= c.occurred_at - INTERVAL 30 DAY
 AND t.occurred_at <= c.occurred_at
"""

ASSEMBLE_JOURNEYS_SQL = f"""
SELECT conversion_id, touchpoint_id, user_id, pos, n, hours_before, channel
FROM ({JOURNEYS_SQL}) j
"""

EMPTY_JOURNEYS_SQL = f"""
SELECT c.conversion_id, c.user_id, c.occurred_at, c.revenue
FROM conversions c
WHERE c.conversion_id NOT IN (SELECT DISTINCT conversion_id FROM ({JOURNEYS_SQL}) j)
"""
