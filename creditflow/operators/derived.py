"""Derived views behind dashboards and command-line reports.

Each is a small transformation of a rollup or of the result rows: model
side-by-side, the comparison matrix, normalised quarantine reasons, the
headline disagreement, credit overlays, run health figures and channel path
transitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.operators.analytics import (ATTRIBUTED_SQL, CHANNEL_PERFORMANCE_SQL_TEMPLATE,
                                            COMPARISON_TOTALS_SQL, MIN_INTERESTING_TOUCHPOINTS,
                                            MODEL_COMPARISON_SQL, SPEND_BY_CHANNEL_SQL)
from creditflow.operators.journeys import JOURNEYS_SQL
from creditflow.operators.models import MODEL_NAMES, check_models

BAR_WIDTH = 24
TOP_REASONS = 5


def side_by_side_models(left_perf: DataFrame, right_perf: DataFrame) -> DataFrame:
    """Two channel_performance frames joined by channel with the revenue delta."""
    l = left_perf.select("channel", F.col("attributed_revenue").alias("left_revenue"),
                         F.col("roas").alias("left_roas"))
    r = right_perf.select("channel", F.col("attributed_revenue").alias("right_revenue"),
                          F.col("roas").alias("right_roas"))
    out = l.join(r, "channel", "full_outer").select(
        "channel",
        F.coalesce("left_revenue", F.lit(0)).cast("decimal(22,2)").alias("left_revenue"),
        "left_roas",
        F.coalesce("right_revenue", F.lit(0)).cast("decimal(22,2)").alias("right_revenue"),
        "right_roas")
    return (out.withColumn("delta", (F.col("right_revenue") - F.col("left_revenue"))
                           .cast("decimal(23,2)"))
            .orderBy(F.col("left_revenue").desc(), F.col("channel")))


def comparison_matrix(comparison: DataFrame, totals: DataFrame,
                      models: tuple[str, ...] = MODEL_NAMES) -> DataFrame:
    """Long-form channel x model matrix with marks, a scaled bar and TOTAL rows."""
    models = check_models(models)
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("model_name"), F.lit(i).alias("ord"),
                                         F.col(m).alias("revenue"))
                                for i, m in enumerate(models)]))
    every = Window.partitionBy()
    largest = F.max("swing").over(every)
    rows = (comparison.select("channel", "max_revenue", "min_revenue", "swing", cells.alias("c"))
            .select("channel", "c.model_name", "c.ord", "c.revenue", "swing",
                    F.when(F.col("c.revenue") == F.col("max_revenue"), "*")
                    .when(F.col("c.revenue") == F.col("min_revenue"), ".")
                    .otherwise("").alias("mark"),
                    F.when(largest == 0, F.lit(0))
                    .otherwise(F.floor(F.col("swing") * BAR_WIDTH / largest)).cast("int").alias("bar"),
                    F.lit(0).alias("_total")))
    total_rows = totals.select(
        F.lit("TOTAL").alias("channel"), "model_name",
        F.array_position(F.array(*[F.lit(m) for m in models]), F.col("model_name"))
        .cast("int").alias("ord"),
        F.col("total_revenue").alias("revenue"), F.col("total_swing").alias("swing"),
        F.lit("").alias("mark"), F.lit(None).cast("int").alias("bar"), F.lit(1).alias("_total"))
    return (rows.unionByName(total_rows)
            .orderBy("_total", F.col("swing").desc(), "channel", "ord")
            .select("channel", "model_name", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                    "mark", F.col("swing").cast("decimal(22,2)").alias("swing"), "bar"))


def normalize_reason(reason):
    """Collapse every single-quoted literal to '?' so ids share one bucket."""
    return F.regexp_replace(reason, "'[^']*'", "'?'")


def top_normalized_reasons(quarantined: DataFrame, top: int = TOP_REASONS,
                           run_ids: list[int] | None = None) -> DataFrame:
    """The most common reasons per source once quoted values are collapsed;
    optionally only for the given ingestion runs."""
    if run_ids is not None:
        quarantined = quarantined.where(F.col("ingestion_run_id").isin(list(run_ids)))
    counts = (quarantined.groupBy("source", normalize_reason(F.col("error_reason"))
                                  .alias("normalized_reason"))
              .agg(F.count(F.lit(1)).alias("records")))
    order = [F.col("records").desc(), F.col("source"), F.col("normalized_reason")]
    return (counts.orderBy(*order).limit(top)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "source", "normalized_reason", "records").orderBy("rank"))


def headline_disagreement(comparison: DataFrame) -> DataFrame:
    """The first row of model_comparison: the most contested channel."""
    return comparison.limit(1).select(
        "channel", "swing", "swing_pct", "most_generous", "max_revenue", "least_generous",
        "min_revenue")


def journey_credit_overlay(results: DataFrame, model: str = "last_touch",
                           limit: int = 12) -> DataFrame:
    """A single-touch model's credit laid over the full linear paths."""
    check_models([model])
    linear = results.where(F.col("model_name") == "linear")
    chosen = results.where(F.col("model_name") == model)
    both = (linear.join(chosen.select("conversion_id").distinct(), "conversion_id", "left_semi"))
    cand = (both.groupBy("conversion_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("attributed_revenue").alias("rev")))
    order = [F.when(F.col("n") >= MIN_INTERESTING_TOUCHPOINTS, 0).otherwise(1),
             F.col("rev").desc(), F.col("conversion_id")]
    # at most `limit` conversions: a bounded broadcast side
    kept = F.broadcast(cand.orderBy(*order).limit(limit).select("conversion_id"))
    rows = linear.join(kept, "conversion_id", "left_semi")
    overlay = (chosen.join(kept, "conversion_id", "left_semi")
               .select("conversion_id", "touchpoint_id", F.col("credit").alias("model_credit")))
    pos = F.row_number().over(Window.partitionBy("conversion_id")
                              .orderBy("touch_at", "touchpoint_id")).cast("int")
    return (rows.join(overlay, ["conversion_id", "touchpoint_id"], "left")
            .select("conversion_id", "touchpoint_id", pos.alias("pos"), "channel",
                    F.col("credit").alias("linear_credit"),
                    F.coalesce("model_credit", F.lit(0)).cast("decimal(8,6)").alias("model_credit"))
            .orderBy("conversion_id", "pos"))


def caught_rate(ingestion_runs: DataFrame, recent: int = 20) -> DataFrame:
    last = ingestion_runs.orderBy(F.col("id").desc()).limit(recent)
    return (last.agg(F.coalesce(F.sum("records_received"), F.lit(0)).cast("long").alias("received"),
                     F.coalesce(F.sum("records_quarantined"), F.lit(0)).cast("long")
                     .alias("quarantined"))
            .withColumn("caught_pct", F.when(F.col("received") == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("quarantined") * 100.0 / F.col("received"))))


def latest_runs_duration(ingestion_runs: DataFrame, latest: int = 6) -> DataFrame:
    return (ingestion_runs.orderBy(F.col("id").desc()).limit(latest)
            .select("id", "source", "status", "started_at",
                    ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6)
                    .alias("duration_s"))
            .orderBy(F.col("id").desc()))


def relative_credit(results: DataFrame) -> DataFrame:
    """Credit as a percentage of the largest credit of the same journey and
    model. The largest credit is an aggregate joined back on the journey key,
    so a very long journey is never held in one window."""
    keys = ["conversion_id", "model_name"]
    top = results.groupBy(*keys).agg(F.max("credit").alias("_top"))
    return results.join(top, keys).select(
        "conversion_id", "touchpoint_id", "model_name",
        (F.col("credit").cast("double") * 100.0 / F.col("_top").cast("double")).alias("relative_pct"))


def channel_path_transitions(journeys: DataFrame) -> DataFrame:
    """Counts of channel -> next channel steps, with start and conversion ends.

    Each touch is joined to the touch at the next position of the same
    journey (an equi-join on (conversion_id, pos), unique per row), so no
    journey has to be ordered inside one task.
    """
    steps = journeys.select("conversion_id", "pos", "n", "channel")
    nxt = steps.select("conversion_id", (F.col("pos") - 1).alias("pos"),
                       F.col("channel").alias("_next"))
    inner = (steps.join(nxt, ["conversion_id", "pos"])
             .select("conversion_id", F.col("channel").alias("f"), F.col("_next").alias("t")))
    starts = steps.where(F.col("pos") == 1).select(
        "conversion_id", F.lit("(start)").alias("f"), F.col("channel").alias("t"))
    ends = steps.where(F.col("pos") == F.col("n")).select(
        "conversion_id", F.col("channel").alias("f"), F.lit("(conversion)").alias("t"))
    return (starts.unionByName(inner).unionByName(ends)
            .groupBy(F.col("f").alias("from_channel"), F.col("t").alias("to_channel"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("conversion_id").alias("journeys")))


def replay_recovery_rate(summary: DataFrame) -> DataFrame:
    """Recovered share per source and in total (0 when nothing was attempted)."""
    total = summary.agg(F.lit("total").alias("source"),
                        F.coalesce(F.sum("attempted"), F.lit(0)).cast("long").alias("attempted"),
                        F.coalesce(F.sum("recovered"), F.lit(0)).cast("long").alias("recovered"))
    rows = summary.select("source", "attempted", "recovered").unionByName(total)
    return rows.withColumn("recovery_pct", F.when(F.col("attempted") == 0, F.lit(0.0))
                           .otherwise(F.col("recovered") * 100.0 / F.col("attempted")))


# DuckDB reference texts.
TOP_NORMALIZED_REASONS_SQL = """
WITH c AS (SELECT source, regexp_replace(error_reason, '''[^'']*''', '''?''', 'g') AS normalized_reason,
                  count(*) AS records
           FROM quarantined_records GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY records DESC, source, normalized_reason) AS INTEGER) AS rank,
       source, normalized_reason, records
FROM c ORDER BY records DESC, source, normalized_reason LIMIT 5
"""

CAUGHT_RATE_SQL = """
WITH r AS (SELECT * FROM ingestion_runs ORDER BY id DESC LIMIT 20)
SELECT CAST(coalesce(sum(records_received), 0) AS BIGINT) AS received,
       CAST(coalesce(sum(records_quarantined), 0) AS BIGINT) AS quarantined,
       CASE WHEN coalesce(sum(records_received), 0) = 0 THEN NULL
            ELSE sum(records_quarantined) * 100.0 / sum(records_received) END AS caught_pct
FROM r
"""

LATEST_RUNS_DURATION_SQL = """
SELECT id, source, status, started_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s
FROM ingestion_runs ORDER BY id DESC LIMIT 6
"""

RELATIVE_CREDIT_SQL = f"""
SELECT conversion_id, touchpoint_id, model_name,
       CAST(credit AS DOUBLE) * 100.0
         / CAST(max(credit) OVER (PARTITION BY conversion_id, model_name) AS DOUBLE) AS relative_pct
FROM ({ATTRIBUTED_SQL}) a
"""

CHANNEL_PATH_TRANSITIONS_SQL = f"""
WITH j AS ({JOURNEYS_SQL}),
steps AS (
  SELECT conversion_id, coalesce(lag(channel) OVER (PARTITION BY conversion_id ORDER BY pos),
                                 '(start)') AS from_channel, channel AS to_channel FROM j
  UNION ALL
  SELECT conversion_id, channel, '(conversion)' FROM j WHERE pos = n)
SELECT from_channel, to_channel, count(*) AS transitions, count(DISTINCT conversion_id) AS journeys
FROM steps GROUP BY 1, 2
"""

SIDE_BY_SIDE_MODELS_SQL = f"""
WITH l AS ({CHANNEL_PERFORMANCE_SQL_TEMPLATE.format(attributed=ATTRIBUTED_SQL, model="last_touch",
                                                    spend=SPEND_BY_CHANNEL_SQL)}),
r AS ({CHANNEL_PERFORMANCE_SQL_TEMPLATE.format(attributed=ATTRIBUTED_SQL, model="first_touch",
                                               spend=SPEND_BY_CHANNEL_SQL)})
SELECT coalesce(l.channel, r.channel) AS channel,
       CAST(coalesce(l.attributed_revenue, 0) AS DECIMAL(22,2)) AS left_revenue, l.roas AS left_roas,
       CAST(coalesce(r.attributed_revenue, 0) AS DECIMAL(22,2)) AS right_revenue, r.roas AS right_roas,
       CAST(coalesce(r.attributed_revenue, 0) - coalesce(l.attributed_revenue, 0) AS DECIMAL(23,2)) AS delta
FROM l FULL OUTER JOIN r ON l.channel = r.channel
ORDER BY left_revenue DESC, channel
"""

HEADLINE_DISAGREEMENT_SQL = f"""
SELECT channel, swing, swing_pct, most_generous, max_revenue, least_generous, min_revenue
FROM ({MODEL_COMPARISON_SQL}) m ORDER BY swing DESC, channel LIMIT 1
"""

COMPARISON_MATRIX_SQL = f"""
WITH m AS ({MODEL_COMPARISON_SQL}),
big AS (SELECT max(swing) AS s FROM m),
cells AS (
  SELECT channel, 'last_touch' AS model_name, last_touch AS revenue, max_revenue, min_revenue, swing FROM m
  UNION ALL SELECT channel, 'first_touch', first_touch, max_revenue, min_revenue, swing FROM m
  UNION ALL SELECT channel, 'linear', linear, max_revenue, min_revenue, swing FROM m
  UNION ALL SELECT channel, 'time_decay', time_decay, max_revenue, min_revenue, swing FROM m
  UNION ALL SELECT channel, 'position_based', position_based, max_revenue, min_revenue, swing FROM m)
SELECT channel, model_name, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CASE WHEN revenue = max_revenue THEN '*' WHEN revenue = min_revenue THEN '.' ELSE '' END AS mark,
       CAST(swing AS DECIMAL(22,2)) AS swing,
       CAST(CASE WHEN big.s = 0 THEN 0 ELSE floor(swing * 24 / big.s) END AS INTEGER) AS bar
FROM cells, big
UNION ALL
SELECT 'TOTAL', model_name, total_revenue, '', total_swing, CAST(NULL AS INTEGER)
FROM ({COMPARISON_TOTALS_SQL}) t
"""

JOURNEY_CREDIT_OVERLAY_SQL = f"""
WITH a AS ({ATTRIBUTED_SQL}),
lin AS (SELECT * FROM a WHERE model_name = 'linear'),
sel AS (SELECT * FROM a WHERE model_name = 'last_touch'),
cand AS (SELECT conversion_id, count(*) AS n, sum(attributed_revenue) AS rev FROM lin
         WHERE conversion_id IN (SELECT conversion_id FROM sel) GROUP BY conversion_id),
kept AS (SELECT conversion_id FROM cand
         ORDER BY CASE WHEN n >= 3 THEN 0 ELSE 1 END, rev DESC, conversion_id LIMIT 12)
SELECT lin.conversion_id, lin.touchpoint_id,
       CAST(row_number() OVER (PARTITION BY lin.conversion_id ORDER BY lin.touch_at, lin.touchpoint_id)
            AS INTEGER) AS pos,
       lin.channel, lin.credit AS linear_credit,
       CAST(coalesce(sel.credit, 0) AS DECIMAL(8,6)) AS model_credit
FROM lin JOIN kept USING (conversion_id)
LEFT JOIN sel ON sel.conversion_id = lin.conversion_id AND sel.touchpoint_id = lin.touchpoint_id
"""
