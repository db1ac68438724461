"""Rollups over attribution results: the numbers a marketing dashboard shows.

The functions take an *enriched* result frame, i.e. attribution rows that
already carry the touch's stored ``channel``, the touch time ``touch_at``
and the conversion time ``conv_at``. Results computed in the same job carry
them from the journey frame for free; stored results get them once from
:func:`enrich_results` (two key joins) instead of once per rollup.

Spend is always aggregated on its own before it meets attribution rows, so
a join can never multiply it; its channel is the campaign's channel, while
attributed revenue takes the touch's own channel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.operators.models import RUN_ATTRIBUTION_SQL, check_models

GRANULARITIES = ("day", "week", "month")
MIN_INTERESTING_TOUCHPOINTS = 3
ROAS_TYPE = "decimal(38,2)"


def enrich_results(results: DataFrame, touchpoints: DataFrame,
                   conversions: DataFrame) -> DataFrame:
    """Attach channel/touch time and conversion time to stored result rows."""
    t = touchpoints.select("touchpoint_id", "channel", "campaign_id",
                           F.col("occurred_at").alias("touch_at"))
    c = conversions.select("conversion_id", F.col("occurred_at").alias("conv_at"))
    return results.join(t, "touchpoint_id").join(c, "conversion_id")


def _check_range(start: dt.date | None, end: dt.date | None) -> None:
    if start is not None and end is not None and start > end:
        raise ValueError("start date must not be after end date")


def conversion_window(col: Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive UTC calendar-day bounds on a timestamp column."""
    _check_range(start, end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(dt.datetime.combine(start, dt.time.min)).cast("timestamp"))
    if end is not None:
        cond = cond & (col < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time.min))
                       .cast("timestamp"))
    return cond


def spend_window(col: Column, start: dt.date | None, end: dt.date | None) -> Column:
    _check_range(start, end)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(start))
    if end is not None:
        cond = cond & (col <= F.lit(end))
    return cond


def roas(revenue: Column, spend: Column) -> Column:
    """revenue / spend rounded half-even to cents; null when spend is 0."""
    return F.when(spend == 0, F.lit(None)).otherwise(
        F.bround(revenue / spend, 2)).cast(ROAS_TYPE)


def spend_by_channel(ad_spend: DataFrame, campaigns: DataFrame, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Spend per campaign channel; rows of unknown campaigns are left out.

    Spend is pre-aggregated per campaign before the lookup join, so the join
    sees one row per campaign whatever the number of spend days.
    """
    per_campaign = (ad_spend.where(spend_window(F.col("date"), start, end))
                    .groupBy("campaign_id")
                    .agg(F.sum("spend").alias("spend"), F.count(F.lit(1)).alias("spend_rows")))
    return (per_campaign
            .join(campaigns.select(F.col("external_id").alias("campaign_id"), "channel"),
                  "campaign_id")
            .groupBy("channel")
            .agg(F.sum("spend").cast("decimal(22,2)").alias("spend"),
                 F.sum("spend_rows").alias("spend_rows")))


def channel_performance(results: DataFrame, ad_spend: DataFrame, campaigns: DataFrame,
                        model: str = "linear", start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Revenue, fractional conversions, rows, spend and ROAS per channel."""
    check_models([model])
    attributed = (results.where((F.col("model_name") == model)
                                & conversion_window(F.col("conv_at"), start, end))
                  .groupBy("channel")
                  .agg(F.sum("attributed_revenue").alias("attributed_revenue"),
                       F.sum("credit").alias("conversions"),
                       F.count(F.lit(1)).alias("touchpoints")))
    spend = spend_by_channel(ad_spend, campaigns, start, end).drop("spend_rows")
    joined = attributed.join(spend, "channel", "full_outer")
    return (joined.select(
        "channel",
        F.coalesce("attributed_revenue", F.lit(0)).cast("decimal(22,2)").alias("attributed_revenue"),
        F.coalesce("conversions", F.lit(0)).cast("decimal(18,6)").alias("conversions"),
        F.coalesce("touchpoints", F.lit(0)).cast("long").alias("touchpoints"),
        F.coalesce("spend", F.lit(0)).cast("decimal(22,2)").alias("spend"))
        .withColumn("roas", roas(F.col("attributed_revenue"), F.col("spend")))
        .orderBy(F.col("attributed_revenue").desc(), F.col("channel")))


def campaign_performance(results: DataFrame, ad_spend: DataFrame, campaigns: DataFrame,
                         model: str = "linear", start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Per campaign under one model: revenue credited to the campaign's
    touches, fractional conversions, rows, the campaign's own spend and ROAS.

    Organic touches (no campaign) form one row with a null campaign_id;
    campaigns with spend but no credited touch are kept with zeros. Name and
    channel come from the campaign table (null for unknown campaigns).
    """
    check_models([model])
    attributed = (results.where((F.col("model_name") == model)
                                & conversion_window(F.col("conv_at"), start, end))
                  .groupBy("campaign_id")
                  .agg(F.sum("attributed_revenue").alias("attributed_revenue"),
                       F.sum("credit").alias("conversions"),
                       F.count(F.lit(1)).alias("touchpoints")))
    spend = (ad_spend.where(spend_window(F.col("date"), start, end))
             .groupBy("campaign_id").agg(F.sum("spend").alias("spend")))
    # full outer on a nullable key: the organic row has no spend partner
    joined = attributed.join(spend, attributed["campaign_id"].eqNullSafe(spend["campaign_id"]),
                             "full_outer")
    names = campaigns.select(F.col("external_id").alias("campaign_id"), "name", "channel")
    out = joined.select(
        F.coalesce(attributed["campaign_id"], spend["campaign_id"]).alias("campaign_id"),
        F.coalesce("attributed_revenue", F.lit(0)).cast("decimal(22,2)").alias("attributed_revenue"),
        F.coalesce("conversions", F.lit(0)).cast("decimal(18,6)").alias("conversions"),
        F.coalesce("touchpoints", F.lit(0)).cast("long").alias("touchpoints"),
        F.coalesce("spend", F.lit(0)).cast("decimal(22,2)").alias("spend"))
    return (out.join(names, "campaign_id", "left")
            .select("campaign_id", "name", "channel", "attributed_revenue", "conversions",
                    "touchpoints", "spend", roas(F.col("attributed_revenue"), F.col("spend"))
                    .alias("roas"))
            .orderBy(F.col("attributed_revenue").desc(), F.col("campaign_id").asc_nulls_first()))


def _first_model_matching(target: Column, models: Sequence[str]) -> Column:
    expr = None
    for m in models:
        expr = (F.when(F.col(m) == target, F.lit(m)) if expr is None
                else expr.when(F.col(m) == target, F.lit(m)))
    return expr


def model_comparison(results: DataFrame, models: Sequence[str] | None = None,
                     start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Channel x model revenue matrix with swing and most/least generous model."""
    models = check_models(models)
    pivot = (results.where(F.col("model_name").isin(list(models))
                           & conversion_window(F.col("conv_at"), start, end))
             .groupBy("channel").pivot("model_name", list(models))
             .agg(F.sum("attributed_revenue")))
    cells = [F.coalesce(F.col(m), F.lit(0)).cast("decimal(22,2)").alias(m) for m in models]
    wide = pivot.select("channel", *cells)
    mx = F.greatest(*[F.col(m) for m in models]) if len(models) > 1 else F.col(models[0])
    mn = F.least(*[F.col(m) for m in models]) if len(models) > 1 else F.col(models[0])
    out = (wide.withColumn("max_revenue", mx.cast("decimal(22,2)"))
           .withColumn("min_revenue", mn.cast("decimal(22,2)"))
           .withColumn("swing", (F.col("max_revenue") - F.col("min_revenue")).cast("decimal(22,2)"))
           .withColumn("swing_pct", F.when(F.col("max_revenue") <= 0, F.lit(0))
                       .otherwise(F.bround(F.col("swing") * 100 / F.col("max_revenue"), 1))
                       .cast("decimal(10,1)"))
           .withColumn("most_generous", _first_model_matching(F.col("max_revenue"), models))
           .withColumn("least_generous", _first_model_matching(F.col("min_revenue"), models)))
    return out.orderBy(F.col("swing").desc(), F.col("channel"))


def comparison_totals(results: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Total attributed revenue per model and the overall swing between models."""
    models = check_models(models)
    spark = results.sparkSession
    names = spark.createDataFrame([(m, i) for i, m in enumerate(models)], "model_name string, ord int")
    totals = (results.where(F.col("model_name").isin(list(models)))
              .groupBy("model_name").agg(F.sum("attributed_revenue").alias("total_revenue")))
    every = Window.partitionBy()
    return (names.join(totals, "model_name", "left")
            .select("model_name", "ord",
                    F.coalesce("total_revenue", F.lit(0)).cast("decimal(22,2)").alias("total_revenue"))
            .withColumn("total_swing", (F.max("total_revenue").over(every)
                                        - F.min("total_revenue").over(every)).cast("decimal(22,2)"))
            .orderBy("ord").drop("ord"))


def timeseries(results: DataFrame, model: str = "linear", granularity: str = "week",
               start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Revenue and fractional conversions per conversion period and channel."""
    check_models([model])
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}, got {granularity!r}")
    return (results.where((F.col("model_name") == model)
                          & conversion_window(F.col("conv_at"), start, end))
            .groupBy(F.date_trunc(granularity, "conv_at").alias("period"), "channel")
            .agg(F.sum("attributed_revenue").cast("decimal(22,2)").alias("attributed_revenue"),
                 F.sum("credit").cast("decimal(18,6)").alias("conversions"))
            .orderBy("period", "channel"))


def check_limit(limit: int, low: int = 1, high: int = 100) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool) or not low <= limit <= high:
        raise ValueError(f"limit must be an integer from {low} to {high}, got {limit!r}")
    return limit


def journey_candidates(results: DataFrame, model: str, limit: int) -> DataFrame:
    """The top-k conversions of a model: >= 3 rows first, then revenue, then id."""
    per_conv = (results.where(F.col("model_name") == model)
                .groupBy("conversion_id")
                .agg(F.count(F.lit(1)).alias("touchpoint_count"),
                     F.sum("attributed_revenue").alias("_rev")))
    order = [F.when(F.col("touchpoint_count") >= MIN_INTERESTING_TOUCHPOINTS, 0).otherwise(1),
             F.col("_rev").desc(), F.col("conversion_id")]
    # limit is at most 100, so the candidate frame is bounded and may be broadcast
    top = per_conv.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_journeys(results: DataFrame, conversions: DataFrame, model: str = "linear",
                 limit: int = 20) -> DataFrame:
    """The k most interesting journeys of a model with their channel path."""
    check_models([model])
    check_limit(limit)
    top = F.broadcast(journey_candidates(results, model, limit))
    touches = (results.where(F.col("model_name") == model)
               .join(top.select("conversion_id"), "conversion_id", "left_semi")
               .groupBy("conversion_id")
               .agg(F.array_join(F.transform(
                   F.array_sort(F.collect_list(F.struct("touch_at", "touchpoint_id", "channel"))),
                   lambda x: x["channel"]), " -> ").alias("path")))
    conv = conversions.select("conversion_id", "external_id", "user_id", "occurred_at", "revenue")
    return (top.join(conv, "conversion_id").join(touches, "conversion_id")
            .select("rank", "conversion_id", "external_id", "user_id", "occurred_at", "revenue",
                    "touchpoint_count", "path")
            .orderBy("rank"))


def recent_runs(ingestion_runs: DataFrame, n: int = 20) -> DataFrame:
    return ingestion_runs.orderBy(F.col("id").desc()).limit(n)


def quarantine_breakdown(quarantined: DataFrame) -> DataFrame:
    """Counts per (source, reason), per source and in total; an empty table has a total of 0."""
    reasons = quarantined.groupBy("source", "error_reason").agg(F.count(F.lit(1)).alias("records"))
    none = F.lit(None).cast("string")
    sources = reasons.groupBy("source").agg(F.sum("records").alias("records"))
    total = reasons.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"))
    out = (reasons.withColumn("level", F.lit("reason"))
           .unionByName(sources.select(F.lit("source").alias("level"), "source", none.alias("error_reason"), "records"))
           .unionByName(total.select(F.lit("total").alias("level"), none.alias("source"), none.alias("error_reason"), "records")))
    order = F.when(F.col("level") == "reason", 0).when(F.col("level") == "source", 1).otherwise(2)
    return (out.select("level", "source", "error_reason", "records")
            .orderBy(order, F.col("records").desc(), F.col("source"), F.col("error_reason")))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, computed in one job."""
    parts = [df.select(F.lit(name).alias("table_name"), F.lit(1).alias("_one"))
             .groupBy("table_name").agg(F.count("_one").alias("rows"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    spark = out.sparkSession
    names = spark.createDataFrame([(n, i) for i, n in enumerate(tables)], "table_name string, ord int")
    return (names.join(out, "table_name", "left")
            .select("table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "ord")
            .orderBy("ord").drop("ord"))


def conversion_date_range(conversions: DataFrame) -> DataFrame:
    return conversions.agg(F.to_date(F.min("occurred_at")).alias("first_date"),
                           F.to_date(F.max("occurred_at")).alias("last_date"))


def dashboard_summary(results: DataFrame, conversions: DataFrame, touchpoints: DataFrame,
                      ad_spend: DataFrame, campaigns: DataFrame,
                      model: str = "last_touch") -> DataFrame:
    """One row of headline numbers for a model, from one-row aggregates."""
    perf = channel_performance(results, ad_spend, campaigns, model)
    totals = perf.agg(F.coalesce(F.sum("attributed_revenue"), F.lit(0)).cast("decimal(22,2)")
                      .alias("total_attributed_revenue"),
                      F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(22,2)").alias("total_spend"),
                      F.count(F.lit(1)).alias("channel_count"))
    counts = conversions.agg(F.count(F.lit(1)).alias("conversion_count"),
                             F.to_date(F.min("occurred_at")).alias("first_date"),
                             F.to_date(F.max("occurred_at")).alias("last_date"))
    tcount = touchpoints.agg(F.count(F.lit(1)).alias("touchpoint_count"))
    top = (model_comparison(results).limit(1)
           .select(F.col("channel").alias("top_channel"), F.col("swing").alias("top_swing"),
                   "most_generous", "least_generous"))
    # left join on a constant keeps the nulls when the comparison is empty
    row = (totals.crossJoin(counts).crossJoin(tcount)
           .join(top, F.lit(True), "left"))
    return row.select(
        "total_attributed_revenue", "total_spend",
        roas(F.col("total_attributed_revenue"), F.col("total_spend")).alias("blended_roas"),
        "conversion_count", "touchpoint_count", "channel_count", "first_date", "last_date",
        "top_channel", "top_swing", "most_generous", "least_generous")


# ---------------------------------------------------------------------------
# DuckDB reference texts (tables registered as views under their names).
# ---------------------------------------------------------------------------

ATTRIBUTED_SQL = f"""
SELECT a.*, t.channel, t.campaign_id, t.occurred_at AS touch_at, c.occurred_at AS conv_at
FROM ({RUN_ATTRIBUTION_SQL}) a
JOIN touchpoints t USING (touchpoint_id)
JOIN conversions c USING (conversion_id)
"""

SPEND_BY_CHANNEL_SQL = """
SELECT c.channel, CAST(sum(s.spend) AS DECIMAL(22,2)) AS spend, count(*) AS spend_rows
FROM ad_spend s JOIN campaigns c ON c.external_id = s.campaign_id
GROUP BY c.channel
"""

CHANNEL_PERFORMANCE_SQL_TEMPLATE = """
WITH a AS (SELECT channel, sum(attributed_revenue) AS attributed_revenue,
                  sum(credit) AS conversions, count(*) AS touchpoints
           FROM ({attributed}) x WHERE model_name = '{model}' GROUP BY channel),
s AS ({spend}),
j AS (SELECT coalesce(a.channel, s.channel) AS channel,
             CAST(coalesce(a.attributed_revenue, 0) AS DECIMAL(22,2)) AS attributed_revenue,
             CAST(coalesce(a.conversions, 0) AS DECIMAL(18,6)) AS conversions,
             CAST(coalesce(a.touchpoints, 0) AS BIGINT) AS touchpoints,
             CAST(coalesce(s.spend, 0) AS DECIMAL(22,2)) AS spend
      FROM a FULL OUTER JOIN s ON a.channel = s.channel)
SELECT *, CASE WHEN spend = 0 THEN NULL
               ELSE CAST(round_even(CAST(attributed_revenue AS DECIMAL(38,10)) / spend, 2)
                         AS DECIMAL(38,2)) END AS roas
FROM j ORDER BY attributed_revenue DESC, channel
"""

CHANNEL_PERFORMANCE_SQL = CHANNEL_PERFORMANCE_SQL_TEMPLATE.format(
    attributed=ATTRIBUTED_SQL, model="linear", spend=SPEND_BY_CHANNEL_SQL)

MODEL_COMPARISON_SQL = f"""
WITH p AS (
  SELECT channel,
    CAST(coalesce(sum(attributed_revenue) FILTER (WHERE model_name = 'last_touch'), 0) AS DECIMAL(22,2)) AS last_touch,
    CAST(coalesce(sum(attributed_revenue) FILTER (WHERE model_name = 'first_touch'), 0) AS DECIMAL(22,2)) AS first_touch,
    CAST(coalesce(sum(attributed_revenue) FILTER (WHERE model_name = 'linear'), 0) AS DECIMAL(22,2)) AS linear,
    CAST(coalesce(sum(attributed_revenue) FILTER (WHERE model_name = 'time_decay'), 0) AS DECIMAL(22,2)) AS time_decay,
    CAST(coalesce(sum(attributed_revenue) FILTER (WHERE model_name = 'position_based'), 0) AS DECIMAL(22,2)) AS position_based
  FROM ({ATTRIBUTED_SQL}) x GROUP BY channel),
m AS (SELECT p.*, greatest(last_touch, first_touch, linear, time_decay, position_based) AS max_revenue,
             least(last_touch, first_touch, linear, time_decay, position_based) AS min_revenue FROM p)
SELECT channel, last_touch, first_touch, linear, time_decay, position_based,
       max_revenue, min_revenue, CAST(max_revenue - min_revenue AS DECIMAL(22,2)) AS swing,
       CASE WHEN max_revenue <= 0 THEN CAST(0 AS DECIMAL(10,1))
            ELSE CAST(round_even(CAST(max_revenue - min_revenue AS DECIMAL(38,10)) * 100 / max_revenue, 1) AS DECIMAL(10,1)) END AS swing_pct,
       CASE max_revenue WHEN last_touch THEN 'last_touch' WHEN first_touch THEN 'first_touch'
            WHEN linear THEN 'linear' WHEN time_decay THEN 'time_decay' ELSE 'position_based' END AS most_generous,
       CASE min_revenue WHEN last_touch THEN 'last_touch' WHEN first_touch THEN 'first_touch'
            WHEN linear THEN 'linear' WHEN time_decay THEN 'time_decay' ELSE 'position_based' END AS least_generous
FROM m ORDER BY swing DESC, channel
"""

COMPARISON_TOTALS_SQL = f"""
WITH m(model_name, ord) AS (VALUES ('last_touch', 0), ('first_touch', 1), ('linear', 2),
                                   ('time_decay', 3), ('position_based', 4)),
t AS (SELECT model_name, sum(attributed_revenue) AS total_revenue
      FROM ({RUN_ATTRIBUTION_SQL}) x GROUP BY model_name),
j AS (SELECT m.model_name, m.ord, CAST(coalesce(t.total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue
      FROM m LEFT JOIN t USING (model_name))
SELECT model_name, total_revenue,
       CAST(max(total_revenue) OVER () - min(total_revenue) OVER () AS DECIMAL(22,2)) AS total_swing
FROM j ORDER BY ord
"""

TIMESERIES_REVENUE_SQL = f"""
SELECT CAST(date_trunc('week', conv_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS period, channel,
       CAST(sum(attributed_revenue) AS DECIMAL(22,2)) AS attributed_revenue,
       CAST(sum(credit) AS DECIMAL(18,6)) AS conversions
FROM ({ATTRIBUTED_SQL}) x WHERE model_name = 'linear'
GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_JOURNEYS_SQL = f"""
WITH a AS (SELECT * FROM ({ATTRIBUTED_SQL}) x WHERE model_name = 'linear'),
cand AS (SELECT conversion_id, count(*) AS touchpoint_count, sum(attributed_revenue) AS rev
         FROM a GROUP BY conversion_id),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY CASE WHEN touchpoint_count >= 3 THEN 0 ELSE 1 END,
                                          rev DESC, conversion_id) AS INTEGER) AS rank FROM cand),
paths AS (SELECT conversion_id, string_agg(channel, ' -> ' ORDER BY touch_at, touchpoint_id) AS path
          FROM a GROUP BY conversion_id)
SELECT top.rank, c.conversion_id, c.external_id, c.user_id, c.occurred_at, c.revenue,
       top.touchpoint_count, paths.path
FROM top JOIN conversions c USING (conversion_id) JOIN paths USING (conversion_id)
WHERE top.rank <= 20 ORDER BY top.rank
"""

RECENT_RUNS_SQL = "SELECT * FROM ingestion_runs ORDER BY id DESC LIMIT 20"

QUARANTINE_BREAKDOWN_SQL = """
SELECT level, source, error_reason, records FROM (
  SELECT 'reason' AS level, source, error_reason, count(*) AS records, 0 AS o
  FROM quarantined_records GROUP BY source, error_reason
  UNION ALL
  SELECT 'source', source, NULL, count(*), 1 FROM quarantined_records GROUP BY source
  UNION ALL
  SELECT 'total', NULL, NULL, count(*), 2 FROM quarantined_records) x
ORDER BY o, records DESC, source, error_reason
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'campaigns' AS table_name, count(*) AS rows FROM campaigns
UNION ALL SELECT 'ad_spend', count(*) FROM ad_spend
UNION ALL SELECT 'touchpoints', count(*) FROM touchpoints
UNION ALL SELECT 'conversions', count(*) FROM conversions
UNION ALL SELECT 'quarantined_records', count(*) FROM quarantined_records
UNION ALL SELECT 'ingestion_runs', count(*) FROM ingestion_runs
"""

CONVERSION_DATE_RANGE_SQL = """
SELECT CAST(min(occurred_at) AT TIME ZONE 'UTC' AS DATE) AS first_date,
       CAST(max(occurred_at) AT TIME ZONE 'UTC' AS DATE) AS last_date
FROM conversions
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH a AS (SELECT campaign_id, sum(attributed_revenue) AS attributed_revenue,
                  sum(credit) AS conversions, count(*) AS touchpoints
           FROM ({ATTRIBUTED_SQL}) x WHERE model_name = 'linear' GROUP BY campaign_id),
s AS (SELECT campaign_id, sum(spend) AS spend FROM ad_spend GROUP BY campaign_id),
j AS (SELECT coalesce(a.campaign_id, s.campaign_id) AS campaign_id,
             CAST(coalesce(a.attributed_revenue, 0) AS DECIMAL(22,2)) AS attributed_revenue,
             CAST(coalesce(a.conversions, 0) AS DECIMAL(18,6)) AS conversions,
             CAST(coalesce(a.touchpoints, 0) AS BIGINT) AS touchpoints,
             CAST(coalesce(s.spend, 0) AS DECIMAL(22,2)) AS spend
      FROM a FULL OUTER JOIN s ON a.campaign_id IS NOT DISTINCT FROM s.campaign_id)
SELECT j.campaign_id, c.name, c.channel, j.attributed_revenue, j.conversions, j.touchpoints, j.spend,
       CASE WHEN j.spend = 0 THEN NULL
            ELSE CAST(round_even(CAST(j.attributed_revenue AS DECIMAL(38,10)) / j.spend, 2)
                      AS DECIMAL(38,2)) END AS roas
FROM j LEFT JOIN campaigns c ON c.external_id = j.campaign_id
ORDER BY j.attributed_revenue DESC, j.campaign_id NULLS FIRST
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH p AS ({CHANNEL_PERFORMANCE_SQL_TEMPLATE.format(attributed=ATTRIBUTED_SQL, model="last_touch",
                                                    spend=SPEND_BY_CHANNEL_SQL)}),
tot AS (SELECT CAST(coalesce(sum(attributed_revenue), 0) AS DECIMAL(22,2)) AS r,
               CAST(coalesce(sum(spend), 0) AS DECIMAL(22,2)) AS s, count(*) AS n FROM p),
c AS (SELECT count(*) AS n, CAST(min(occurred_at) AT TIME ZONE 'UTC' AS DATE) AS f,
             CAST(max(occurred_at) AT TIME ZONE 'UTC' AS DATE) AS l FROM conversions),
top AS (SELECT * FROM ({MODEL_COMPARISON_SQL}) m ORDER BY swing DESC, channel LIMIT 1)
SELECT tot.r AS total_attributed_revenue, tot.s AS total_spend,
       CASE WHEN tot.s = 0 THEN NULL
            ELSE CAST(round_even(CAST(tot.r AS DECIMAL(38,10)) / tot.s, 2) AS DECIMAL(38,2)) END AS blended_roas,
       c.n AS conversion_count, (SELECT count(*) FROM touchpoints) AS touchpoint_count, tot.n AS channel_count,
       c.f AS first_date, c.l AS last_date, top.channel AS top_channel, top.swing AS top_swing,
       top.most_generous, top.least_generous
FROM tot CROSS JOIN c LEFT JOIN top ON TRUE
"""
