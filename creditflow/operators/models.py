"""Attribution models and exact apportionment of credit and revenue.

Five models are built in; ``register_model`` adds others by name, each a rule
that weighs the touches of a journey.

Each model turns a journey into integer *units* out of ``UNITS`` (one
million) per touch; the units of a journey always sum to exactly ``UNITS``.
Revenue is then split in integer cents by the largest-remainder method over
the quantised credits, so each journey's cents sum exactly to its revenue.

Every step is a column expression or a window partitioned by
``conversion_id``: all five models are scored from one journey frame in one
plan, with no Python on the rows.

Tie-break for every leftover unit or cent is the smaller ``touchpoint_id``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.operators.journeys import JOURNEYS_SQL
from creditflow.operators.ranking import SpreadGroups, WindowGroups
from creditflow.sources.tables import CREDIT, MONEY

UNITS = 1_000_000

# Registry order matters: it breaks ties when naming the most and least
# generous model of a channel.
MODEL_NAMES = ("last_touch", "first_touch", "linear", "time_decay", "position_based")


WeightRule = Callable[[dict[str, Column]], Column]

_weight_rules: dict[str, WeightRule] = {}


def register_model(name: str, weight: WeightRule) -> None:
    """Add an attribution model, or replace one that was added before.

    ``weight`` gets the columns of a journey's touches by name (``pos``, ``n``,
    ``hours_before``, ``channel``, ``campaign_id``, ``touch_type``, ``revenue``,
    ...) and returns a number for each touch. Credit is shared in proportion;
    null, NaN and negative weights count as 0, and a journey without any weight is
    shared equally. The name works wherever a model can be chosen.
    """
    if not re.fullmatch("[a-z][a-z0-9_]*", name) or name in MODEL_NAMES:
        raise ValueError(f"a model can't be called {name!r}")
    _weight_rules[name] = weight


def check_models(models: Sequence[str] | None) -> tuple[str, ...]:
    """Validate a model selection, keeping registry order; None means all built-in ones."""
    if models is None:
        return MODEL_NAMES
    known = (*MODEL_NAMES, *_weight_rules)
    unknown = [m for m in models if m not in known]
    if unknown:
        raise ValueError(f"unknown attribution models: {unknown}")
    return tuple(m for m in known if m in set(models))


def idiv(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs (SQL ``div``)."""
    return F.call_function("div", a, b)


def _last_touch(j: dict[str, Column], half_life_days: float) -> Column:
    return F.when(j["pos"] == j["n"], F.lit(UNITS)).otherwise(F.lit(0))


def _first_touch(j: dict[str, Column], half_life_days: float) -> Column:
    return F.when(j["pos"] == 1, F.lit(UNITS)).otherwise(F.lit(0))


def _linear(j: dict[str, Column], half_life_days: float) -> Column:
    n = j["n"].cast("long")
    return idiv(F.lit(UNITS), n) + F.when(j["idrank"] <= F.lit(UNITS) % n, 1).otherwise(0)


def _position_based(j: dict[str, Column], half_life_days: float) -> Column:
    n = j["n"].cast("long")
    middle = F.greatest(n - 2, F.lit(1))
    ends = (j["pos"] == 1) | (j["pos"] == j["n"])
    # rank of this touch's id among the middle touches (ends removed)
    midrank = (j["idrank"]
               - F.when(j["first_id"] < j["touchpoint_id"], 1).otherwise(0)
               - F.when(j["last_id"] < j["touchpoint_id"], 1).otherwise(0))
    share = idiv(F.lit(200_000), middle) + F.when(midrank <= F.lit(200_000) % middle, 1).otherwise(0)
    return (F.when(n == 1, F.lit(UNITS))
             .when(n == 2, F.lit(UNITS // 2))
             .when(ends, F.lit(400_000))
             .otherwise(share))


def _time_decay(j: dict[str, Column], half_life_days: float) -> Column:
    return j["decay_units"]


ModelFn = Callable[[dict[str, Column], float], Column]

# name -> function of the journey columns returning integer units per touch
MODELS: dict[str, ModelFn] = {
    "last_touch": _last_touch,
    "first_touch": _first_touch,
    "linear": _linear,
    "time_decay": _time_decay,
    "position_based": _position_based,
}


# 0.5 ** 600 is still far above the smallest double
MOST_HALF_LIVES = 600


def _whole_units(rows: DataFrame, raw: Column, name: str, groups) -> DataFrame:
    """Add ``name``: ``raw`` units rounded down, and what is left of ``UNITS``
    one each to the largest fractions, ties to the smaller touchpoint_id."""
    out = (rows.withColumn("_raw", raw).withColumn("_fl", F.floor("_raw"))
           .withColumn("_frac", F.col("_raw") - F.col("_fl")))
    out = groups.totals(out, {"_sfl": F.sum("_fl")})
    out = groups.rank(out, [F.col("_frac").desc(), F.col("touchpoint_id")], "_drank")
    return (out.withColumn(name, F.col("_fl") + F.when(F.col("_drank") <= F.lit(UNITS) - F.col("_sfl"), 1).otherwise(0))
            .drop("_raw", "_fl", "_frac", "_sfl", "_drank"))


def _weighted_units(rows: DataFrame, model: str, groups) -> DataFrame:
    """Add the units that a registered model gives each touch."""
    weight = _weight_rules[model]({c: F.col(c) for c in rows.columns}).cast("double")
    rows = rows.withColumn("_w", F.when((weight > 0) & ~F.isnan(weight), weight).otherwise(0.0))
    rows = groups.totals(rows, {"_sw": F.sum("_w")})
    raw = F.when(F.col("_sw") > 0, F.lit(float(UNITS)) * F.col("_w") / F.col("_sw")).otherwise(F.lit(float(UNITS)) / F.col("n"))
    return _whole_units(rows, raw, f"_{model}_units", groups).drop("_w", "_sw")


def _journey_features(journeys: DataFrame, half_life_days: float, models: Sequence[str],
                      groups) -> DataFrame:
    """Per-touch helpers the models read: id rank, end ids, units by weight.

    ``groups`` ranks and totals per conversion (windows for ordinary
    journeys, a spread computation for journeys of heavy users).
    """
    out = groups.rank(journeys, [F.col("touchpoint_id")], "idrank")
    out = groups.totals(out, {
        "first_id": F.min_by("touchpoint_id", F.col("pos")),
        "last_id": F.max_by("touchpoint_id", F.col("pos")),
        "_nearest": F.min("hours_before")})
    if "time_decay" in models:
        half_life_hours = float(half_life_days) * 24.0
        hours, nearest = (F.greatest(F.col(c), F.lit(0.0)) for c in ("hours_before", "_nearest"))
        # only ratios count: where all weights would vanish, the nearest touch weighs 1
        vanishing = nearest / F.lit(half_life_hours) > MOST_HALF_LIVES
        weight = F.pow(F.lit(0.5), F.when(vanishing, hours - nearest).otherwise(hours)
                       / F.lit(half_life_hours))
        out = groups.totals(out.withColumn("_w", weight), {"_sw": F.sum("_w")})
        out = _whole_units(out, F.lit(float(UNITS)) * (F.col("_w") / F.col("_sw")), "decay_units", groups).drop("_w", "_sw")
    for model in models:
        if model in _weight_rules:
            out = _weighted_units(out, model, groups)
    return out.drop("_nearest")


def score_units(journeys: DataFrame, models: Sequence[str] | None = None,
                half_life_days: float = 7.0, carry: Sequence[str] = (),
                groups=None) -> DataFrame:
    """Long frame (conversion_id, touchpoint_id, model_name, units, revenue).

    Only touches with units > 0 are kept; ``carry`` names journey columns to
    keep on every row (for example the channel, for rollups).
    """
    models = check_models(models)
    if half_life_days <= 0:
        raise ValueError("half_life_days must be positive")
    feats = _journey_features(journeys, half_life_days, models,
                              groups or WindowGroups(["conversion_id"]))
    cols = {c: F.col(c) for c in feats.columns}
    scored = F.explode(F.array(*[
        F.struct(F.lit(m).alias("model_name"),
                 (cols[f"_{m}_units"] if m in _weight_rules else MODELS[m](cols, half_life_days)).cast("long").alias("units"))
        for m in models]))
    return (feats.select("conversion_id", "touchpoint_id", "revenue", *carry, scored.alias("_m"))
            .select("conversion_id", "touchpoint_id", "_m.model_name", "_m.units", "revenue",
                    *carry)
            .where(F.col("units") > 0))


def apportion_revenue(units: DataFrame, carry: Sequence[str] = (), groups=None) -> DataFrame:
    """Split each journey's revenue in cents by its units, largest remainder.

    cents = revenue x 100; each touch gets floor(cents x units / UNITS); the
    leftover cents go one each to the largest remainders, ties to the smaller
    touchpoint_id. Zero-unit rows have remainder 0 and never receive a cent,
    so they may be filtered beforehand.
    """
    groups = groups or WindowGroups(["conversion_id", "model_name"])
    cents = (F.col("revenue") * 100).cast("long")
    product = cents * F.col("units")
    out = (units.withColumn("_cents", cents)
           .withColumn("_fl", idiv(product, F.lit(UNITS)))
           .withColumn("_rem", F.pmod(product, F.lit(UNITS))))
    out = groups.totals(out, {"_sfl": F.sum("_fl")})
    out = groups.rank(out, [F.col("_rem").desc(), F.col("touchpoint_id")], "_rank")
    return out.select(
        "conversion_id", "touchpoint_id", "model_name",
        (F.col("units").cast("decimal(20,0)") / F.lit(UNITS)).cast(CREDIT).alias("credit"),
        ((F.col("_fl") + F.when(F.col("_rank") <= F.col("_cents") - F.col("_sfl"), 1).otherwise(0))
         .cast("decimal(20,0)") / F.lit(100)).cast(MONEY).alias("attributed_revenue"),
        *carry)


def attribute(journeys: DataFrame, models: Sequence[str] | None = None,
              half_life_days: float = 7.0, carry: Sequence[str] = ()) -> DataFrame:
    """Attribution rows for the selected models from one journey frame.

    Ordinary journeys are scored with windows, one journey per task. When the
    frame flags journeys of heavy users (``_hot``), those are scored with
    ranks and totals spread over many tasks.
    """
    if "_hot" not in journeys.columns:
        return apportion_revenue(score_units(journeys, models, half_life_days, carry), carry)
    width = journeys.sparkSession.sparkContext.defaultParallelism
    light = journeys.where(~F.col("_hot")).drop("_hot")
    heavy = journeys.where(F.col("_hot")).drop("_hot")
    light_rows = apportion_revenue(score_units(light, models, half_life_days, carry), carry)
    heavy_units = score_units(heavy, models, half_life_days, carry,
                              SpreadGroups(["conversion_id"], width))
    heavy_rows = apportion_revenue(heavy_units, carry,
                                   SpreadGroups(["conversion_id", "model_name"], width))
    return light_rows.unionByName(heavy_rows)


def attribute_enriched(journeys: DataFrame, models: Sequence[str] | None = None,
                       half_life_days: float = 7.0) -> DataFrame:
    """Attribution rows carrying channel, campaign_id, touch_at and conv_at
    for rollups."""
    j = journeys.withColumnRenamed("occurred_at", "touch_at")
    carry = ("channel", "campaign_id", "touch_at", "conv_at") if "campaign_id" in j.columns \
        else ("channel", "touch_at", "conv_at")
    return attribute(j, models, half_life_days, carry=carry)


RESULT_COLUMNS = ("conversion_id", "touchpoint_id", "model_name", "credit",
                  "attributed_revenue")


# DuckDB text of the five models over the journey rows, used as a reference
# by the tests: the same unit rules and the same largest-remainder cents.
ATTRIBUTION_SQL_TEMPLATE = """
WITH j AS ({journeys}),
f AS (
  SELECT j.*,
         row_number() OVER (PARTITION BY conversion_id ORDER BY touchpoint_id) AS idrank,
         row_number() OVER (PARTITION BY conversion_id
                            ORDER BY (pos = 1 OR pos = n), touchpoint_id) AS midrank,
         pow(0.5, greatest(hours_before, 0.0) / 168.0) AS w
  FROM j),
f2 AS (SELECT f.*, 1000000.0 * (w / sum(w) OVER (PARTITION BY conversion_id)) AS raw FROM f),
f3 AS (SELECT f2.*, floor(raw) AS fl, raw - floor(raw) AS frac,
              1000000 - sum(floor(raw)) OVER (PARTITION BY conversion_id) AS dleft FROM f2),
f4 AS (SELECT f3.*, row_number() OVER (PARTITION BY conversion_id
                                       ORDER BY frac DESC, touchpoint_id) AS drank FROM f3),
u AS (
  SELECT conversion_id, touchpoint_id, revenue, 'last_touch' AS model_name,
         CASE WHEN pos = n THEN 1000000 ELSE 0 END AS units FROM f4
  UNION ALL
  SELECT conversion_id, touchpoint_id, revenue, 'first_touch',
         CASE WHEN pos = 1 THEN 1000000 ELSE 0 END FROM f4
  UNION ALL
  SELECT conversion_id, touchpoint_id, revenue, 'linear',
         1000000 // n + CASE WHEN idrank <= 1000000 % n THEN 1 ELSE 0 END FROM f4
  UNION ALL
  SELECT conversion_id, touchpoint_id, revenue, 'time_decay',
         CAST(fl AS BIGINT) + CASE WHEN drank <= dleft THEN 1 ELSE 0 END FROM f4
  UNION ALL
  SELECT conversion_id, touchpoint_id, revenue, 'position_based',
         CASE WHEN n = 1 THEN 1000000 WHEN n = 2 THEN 500000
              WHEN pos = 1 OR pos = n THEN 400000
              ELSE 200000 // (n - 2) + CASE WHEN midrank <= 200000 % (n - 2) THEN 1 ELSE 0 END
         END FROM f4),
r AS (SELECT u.*, CAST(revenue * 100 AS BIGINT) AS cents,
             CAST(revenue * 100 AS BIGINT) * CAST(units AS BIGINT) AS p
      FROM u WHERE units > 0),
r2 AS (SELECT r.*, p // 1000000 AS cfl, p % 1000000 AS rem,
              cents - sum(p // 1000000) OVER (PARTITION BY conversion_id, model_name) AS cleft
       FROM r),
r3 AS (SELECT r2.*, row_number() OVER (PARTITION BY conversion_id, model_name
                                       ORDER BY rem DESC, touchpoint_id) AS crank FROM r2)
SELECT conversion_id, touchpoint_id, model_name,
       CAST(units / 1000000 AS DECIMAL(8,6)) AS credit,
       CAST((cfl + CASE WHEN crank <= cleft THEN 1 ELSE 0 END) / 100 AS DECIMAL(12,2))
         AS attributed_revenue
FROM r3
"""

RUN_ATTRIBUTION_SQL = ATTRIBUTION_SQL_TEMPLATE.format(journeys=JOURNEYS_SQL)
LAST_TOUCH_SQL = f"SELECT * FROM ({RUN_ATTRIBUTION_SQL}) a WHERE model_name = 'last_touch'"
FIRST_TOUCH_SQL = f"SELECT * FROM ({RUN_ATTRIBUTION_SQL}) a WHERE model_name = 'first_touch'"
LINEAR_SQL = f"SELECT * FROM ({RUN_ATTRIBUTION_SQL}) a WHERE model_name = 'linear'"
TIME_DECAY_SQL = f"SELECT * FROM ({RUN_ATTRIBUTION_SQL}) a WHERE model_name = 'time_decay'"
POSITION_BASED_SQL = f"SELECT * FROM ({RUN_ATTRIBUTION_SQL}) a WHERE model_name = 'position_based'"
