"""Reports that compare: two runs, two periods, many settings, cohorts over time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.operators import analytics as A
from creditflow.operators import models as M

MONEY_SUM = "decimal(22,2)"


def top_journey_touches(results: DataFrame, touchpoints: DataFrame, model: str = "linear",
                        limit: int = 20) -> DataFrame:
    """Every credited touch of the top journeys, in the order of the journeys."""
    M.check_models([model])
    A.check_limit(limit)
    top = A.journey_candidates(results, model, limit).select("conversion_id", "rank")
    rows = (results.where(F.col("model_name") == model).drop("channel", "touch_at")
            .join(F.broadcast(top), "conversion_id")
            .join(touchpoints.select("touchpoint_id", "channel", "touch_type", "occurred_at"), "touchpoint_id"))
    place = F.row_number().over(Window.partitionBy("conversion_id").orderBy("occurred_at", "touchpoint_id"))
    return rows.withColumn("pos", place.cast("int")).select(
        "rank", "conversion_id", "pos", "touchpoint_id", "channel", "touch_type", "occurred_at", "credit",
        "attributed_revenue").orderBy("rank", "pos")


def _compared_runs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every row of two attribution runs, with both values and the kind of change."""
    key = ["conversion_id", "touchpoint_id", "model_name"]
    side = lambda rows, name: rows.select(*key, F.col("credit").alias(f"{name}_credit"),
                                          F.col("attributed_revenue").alias(f"{name}_revenue"))
    both = side(old, "old").join(side(new, "new"), key, "full")
    same = (F.col("old_credit") == F.col("new_credit")) & (F.col("old_revenue") == F.col("new_revenue"))
    change = (F.when(F.col("old_credit").isNull(), "added").when(F.col("new_credit").isNull(), "removed")
              .when(~same, "changed").otherwise("unchanged"))
    return both.select(*key, change.alias("change"), "old_credit", "new_credit", "old_revenue", "new_revenue")


def attribution_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows on which two attribution runs differ, with both values."""
    return _compared_runs(old, new).where("change != 'unchanged'")


def attribution_change_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """``rows`` that were added, removed, changed and unchanged between two runs, per model."""
    return _compared_runs(old, new).groupBy("model_name", "change").agg(F.count("*").alias("rows"))


def period_over_period(results: DataFrame, ad_spend: DataFrame, campaigns: DataFrame,
                       before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date]) -> DataFrame:
    """Revenue, spend and ROAS of two periods per channel and model."""
    inside = {name: A.conversion_window(F.col("conv_at"), *days)
              for name, days in (("before", before), ("after", after))}
    revenue = (results.where(inside["before"] | inside["after"]).groupBy("channel", "model_name")
               .agg(*(F.sum(F.when(test, F.col("attributed_revenue"))).alias(f"revenue_{name}")
                      for name, test in inside.items())))
    spend = reduce(lambda a, b: a.join(b, "channel", "full"), (
        A.spend_by_channel(ad_spend, campaigns, *days).select("channel", F.col("spend").alias(f"spend_{name}"))
        for name, days in (("before", before), ("after", after))))
    channels = revenue.select("channel").union(spend.select("channel")).distinct()
    models = F.explode(F.array(*map(F.lit, M.MODEL_NAMES))).alias("model_name")
    money = lambda name: F.coalesce(F.col(name), F.lit(0)).cast(MONEY_SUM)
    return (channels.select("channel", models).join(revenue, ["channel", "model_name"], "left")
            .join(spend, "channel", "left")
            .withColumns({name: money(name) for name in ("revenue_before", "revenue_after", "spend_before",
                                                         "spend_after")})
            .select("channel", "model_name", "revenue_before", "revenue_after",
                    (F.col("revenue_after") - F.col("revenue_before")).alias("revenue_change"),
                    "spend_before", "spend_after",
                    A.roas(F.col("revenue_before"), F.col("spend_before")).alias("roas_before"),
                    A.roas(F.col("revenue_after"), F.col("spend_after")).alias("roas_after")))


def time_decay_sensitivity(journeys: DataFrame, lookback_days: Sequence[int],
                           half_life_hours: Sequence[int]) -> DataFrame:
    """Channel revenue under time decay for every lookback and half-life.

    ``journeys`` are assembled once, with the longest lookback; a shorter one
    keeps the touches that lie within it.
    """
    parts = []
    for days in lookback_days:
        near = journeys.where(F.col("hours_before") <= 24 * days)
        for hours in half_life_hours:
            rows = M.attribute(near, ["time_decay"], hours / 24, carry=("channel",))
            parts.append(rows.groupBy("channel").agg(
                F.sum("credit").cast("decimal(18,6)").alias("conversions"),
                F.sum("attributed_revenue").cast(MONEY_SUM).alias("attributed_revenue")).select(
                F.lit(days).alias("lookback_days"), F.lit(hours).alias("half_life_hours"), "*"))
    return reduce(DataFrame.unionByName, parts)


def acquisition_cohorts(journeys: DataFrame, conversions: DataFrame, ad_spend: DataFrame,
                        campaigns: DataFrame) -> DataFrame:
    """Customers by month and channel of their first conversion: what winning
    them cost and what they spend in each month from then on."""
    month = lambda c: F.trunc(F.to_date(c), "month")
    first = conversions.groupBy("user_id").agg(
        F.min(F.struct("occurred_at", "conversion_id")).alias("first")).select(
        "user_id", month("first.occurred_at").alias("cohort_month"), F.col("first.conversion_id").alias("conversion_id"))
    opening = journeys.where("pos = 1").select("conversion_id", "channel")
    users = first.join(opening, "conversion_id", "left").drop("conversion_id")
    # whole months, counted on first days
    since = F.months_between(month("occurred_at"), "cohort_month").cast("int")
    cohort = ["cohort_month", "channel"]
    monthly = conversions.join(users, "user_id").groupBy(*cohort, since.alias("months_since"), "user_id").agg(
        F.count("*").alias("n"), F.sum("revenue").alias("sum")).groupBy(*cohort, "months_since").agg(
        F.count("*").alias("buyers"), F.sum("n").alias("conversions"), F.sum("sum").cast(MONEY_SUM).alias("revenue"))
    sizes = users.groupBy(*cohort).agg(F.count("*").alias("customers"))
    spend = (ad_spend.groupBy("campaign_id", month("date").alias("_month")).agg(F.sum("spend").alias("spend"))
             .join(campaigns.select(F.col("external_id").alias("campaign_id"), F.col("channel").alias("_channel")),
                   "campaign_id").groupBy("_month", "_channel").agg(F.sum("spend").alias("spend")))
    cost = sizes.join(spend, (F.col("cohort_month") == F.col("_month")) & (F.col("channel") == F.col("_channel")),
                      "left").select(F.col("cohort_month").alias("_month"), F.col("channel").alias("_channel"),
                                     "customers", F.coalesce("spend", F.lit(0)).cast(MONEY_SUM).alias("spend"))
    return monthly.join(cost, (F.col("cohort_month") == F.col("_month"))
                        & F.col("channel").eqNullSafe(F.col("_channel"))).select(
        *cohort, "months_since", "customers", "buyers", "conversions", "revenue", "spend",
        F.bround(F.col("spend") / F.col("customers"), 2).cast("decimal(38,2)").alias("acquisition_cost"))
