"""Dataset profiles and audit checks over the stored tables.

These answer "is the data what we think it is": summary counts, channel
breakdowns, spend against observed touches, duplicate keys, counter
identities, out-of-window timestamps, load lag and money reconciliation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.operators.analytics import roas, spend_by_channel
from creditflow.operators.journeys import EMPTY_JOURNEYS_SQL
from creditflow.operators.models import MODEL_NAMES, RUN_ATTRIBUTION_SQL


def dataset_summary(campaigns: DataFrame, ad_spend: DataFrame, touchpoints: DataFrame,
                    conversions: DataFrame) -> DataFrame:
    users = (touchpoints.select("user_id").unionByName(conversions.select("user_id"))
             .agg(F.count_distinct("user_id").alias("users")))
    conv = conversions.agg(F.count(F.lit(1)).alias("conversions"),
                           F.count_distinct("user_id").alias("converting_users"),
                           F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    spend = ad_spend.agg(F.count(F.lit(1)).alias("spend_rows"),
                         F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(22,2)").alias("spend"))
    camp = campaigns.agg(F.count(F.lit(1)).alias("campaigns"))
    touch = touchpoints.agg(F.count(F.lit(1)).alias("touchpoints"))
    row = camp.crossJoin(spend).crossJoin(touch).crossJoin(conv).crossJoin(users)
    return row.select(
        "campaigns", "spend_rows", "touchpoints", "conversions", "users", "converting_users",
        F.when(F.col("users") == 0, F.lit(0.0))
        .otherwise(F.col("converting_users") / F.col("users")).alias("conversion_rate"),
        "spend", "revenue", roas(F.col("revenue"), F.col("spend")).alias("blended_roas"))


def last_touch_per_user(touchpoints: DataFrame) -> DataFrame:
    """Each user's latest touch channel (ties to the larger touchpoint_id).

    An aggregate, not a window: partial aggregation keeps a heavy user cheap.
    """
    return (touchpoints.groupBy("user_id")
            .agg(F.max_by("channel", F.struct("occurred_at", "touchpoint_id")).alias("channel")))


def channel_breakdown(campaigns: DataFrame, ad_spend: DataFrame,
                      touchpoints: DataFrame) -> DataFrame:
    camp = campaigns.groupBy("channel").agg(F.count(F.lit(1)).alias("campaigns"))
    touch = touchpoints.groupBy("channel").agg(F.count(F.lit(1)).alias("touchpoints"))
    last = last_touch_per_user(touchpoints).groupBy("channel").agg(
        F.count(F.lit(1)).alias("last_touches"))
    spend = spend_by_channel(ad_spend, campaigns).drop("spend_rows")
    out = (camp.join(touch, "channel", "full_outer").join(last, "channel", "full_outer")
           .join(spend, "channel", "left"))
    return out.select(
        "channel",
        F.coalesce("campaigns", F.lit(0)).cast("long").alias("campaigns"),
        F.coalesce("touchpoints", F.lit(0)).cast("long").alias("touchpoints"),
        F.coalesce("last_touches", F.lit(0)).cast("long").alias("last_touches"),
        F.coalesce("spend", F.lit(0)).cast("decimal(22,2)").alias("spend")).orderBy("channel")


def touches_before_conversion(touchpoints: DataFrame, conversions: DataFrame) -> DataFrame:
    """Histogram of earlier touches per conversion: '1' (0 or 1), '2', '3+'.

    Only the three earliest touch times of each user matter, so they are
    found with a top-3 window whose limit Spark applies before the shuffle;
    a heavy user never sends more than three rows per task to one reducer.
    """
    first3 = (touchpoints.select("user_id", "occurred_at")
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy("user_id").orderBy("occurred_at")))
              .where(F.col("_r") <= 3)
              .groupBy("user_id")
              .agg(*[F.max(F.when(F.col("_r") == i, F.col("occurred_at"))).alias(f"_t{i}")
                     for i in (1, 2, 3)]))
    c = conversions.select("conversion_id", "user_id", "occurred_at").join(first3, "user_id", "left")
    k = (F.when(F.col("_t3") < F.col("occurred_at"), 3)
         .when(F.col("_t2") < F.col("occurred_at"), 2)
         .when(F.col("_t1") < F.col("occurred_at"), 1).otherwise(0))
    bucket = F.when(k <= 1, "1").when(k == 2, "2").otherwise("3+")
    return c.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("conversions")).orderBy("bucket")


def spend_vs_observed(ad_spend: DataFrame, touchpoints: DataFrame) -> DataFrame:
    observed = (touchpoints.where(F.col("campaign_id").isNotNull())
                .groupBy("campaign_id", F.to_date("occurred_at").alias("day"))
                .agg(F.count(F.when(F.col("touch_type").isin("impression", "email_open"), 1))
                     .alias("observed_impressions"),
                     F.count(F.when(F.col("touch_type").isin("click", "visit"), 1))
                     .alias("observed_clicks")))
    # copies of a (campaign, day) row are identical, keep one
    reported = (ad_spend.select("campaign_id", F.col("date").alias("day"),
                                F.col("impressions").alias("reported_impressions"),
                                F.col("clicks").alias("reported_clicks"))
                .dropDuplicates(["campaign_id", "day"]))
    j = observed.join(reported, ["campaign_id", "day"], "left")
    missing = F.col("reported_impressions").isNull() & F.col("reported_clicks").isNull()
    return j.select(
        "campaign_id", "day", "observed_impressions", "observed_clicks",
        "reported_impressions", "reported_clicks", missing.alias("missing_spend"),
        ((~missing) & ((F.col("reported_impressions") < F.col("observed_impressions"))
                       | (F.col("reported_clicks") < F.col("observed_clicks"))))
        .alias("under_reported"))


def opening_closing_channels(touchpoints: DataFrame) -> DataFrame:
    per_user = (touchpoints.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.min_by("channel", F.struct("occurred_at", "touchpoint_id")).alias("_open"),
                     F.max_by("channel", F.struct("occurred_at", "touchpoint_id")).alias("_close"))
                .where(F.col("_n") >= 2))
    ends = per_user.select(F.explode(F.array(
        F.struct(F.col("_open").alias("channel"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(F.col("_close").alias("channel"), F.lit(0).alias("o"), F.lit(1).alias("c"))))
        .alias("e"))
    return (ends.groupBy(F.col("e.channel").alias("channel"))
            .agg(F.sum("e.o").cast("long").alias("opening"), F.sum("e.c").cast("long").alias("closing"))
            .orderBy("channel"))


def duplicate_key_audit(campaigns: DataFrame, ad_spend: DataFrame, touchpoints: DataFrame,
                        conversions: DataFrame) -> DataFrame:
    keyed = [
        campaigns.select(F.lit("campaigns").alias("table_name"), F.col("external_id").alias("key_value")),
        ad_spend.select(F.lit("ad_spend").alias("table_name"),
                        F.concat_ws("/", "campaign_id", F.date_format("date", "yyyy-MM-dd"))
                        .alias("key_value")),
        touchpoints.select(F.lit("touchpoints").alias("table_name"),
                           F.col("external_id").alias("key_value")),
        conversions.select(F.lit("conversions").alias("table_name"),
                           F.col("external_id").alias("key_value")),
    ]
    allkeys = keyed[0]
    for k in keyed[1:]:
        allkeys = allkeys.unionByName(k)
    return (allkeys.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).orderBy("table_name", "key_value"))


def revenue_reconciliation(conversions: DataFrame, results: DataFrame,
                           empty: DataFrame) -> DataFrame:
    spark = conversions.sparkSession
    names = spark.createDataFrame([(m, i) for i, m in enumerate(MODEL_NAMES)],
                                  "model_name string, ord int")
    total = conversions.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)")
                            .alias("total_revenue"))
    unattributed = empty.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)")
                             .alias("unattributed"))
    attributed = results.groupBy("model_name").agg(F.sum("attributed_revenue").alias("attributed"))
    return (names.join(attributed, "model_name", "left").crossJoin(total).crossJoin(unattributed)
            .select("model_name", "ord", "total_revenue",
                    F.coalesce("attributed", F.lit(0)).cast("decimal(22,2)").alias("attributed"),
                    "unattributed")
            .withColumn("difference", (F.col("total_revenue") - F.col("attributed")
                                       - F.col("unattributed")).cast("decimal(23,2)"))
            .orderBy("ord").drop("ord"))


def counter_identity_audit(ingestion_runs: DataFrame) -> DataFrame:
    gap = F.col("records_received") - F.col("records_ingested") - F.col("records_quarantined")
    return (ingestion_runs.where(gap != 0)
            .select("id", "source", "status", "records_received", "records_ingested",
                    "records_quarantined", gap.alias("gap")).orderBy("id"))


def out_of_window_rows(touchpoints: DataFrame, conversions: DataFrame, ad_spend: DataFrame,
                       first_day: dt.date = dt.date(2026, 4, 1),
                       last_day: dt.date = dt.date(2026, 9, 1)) -> DataFrame:
    def check(df: DataFrame, name: str, day, value) -> DataFrame:
        outside = (day < F.lit(first_day)) | (day > F.lit(last_day))
        return df.agg(F.lit(name).alias("column_name"),
                      F.count(F.when(outside, 1)).alias("rows_outside"),
                      F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    parts = [
        check(touchpoints, "touchpoints.occurred_at", F.to_date("occurred_at"), F.col("occurred_at")),
        check(conversions, "conversions.occurred_at", F.to_date("occurred_at"), F.col("occurred_at")),
        check(ad_spend, "ad_spend.date", F.col("date"), F.col("date").cast("timestamp")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrival_profile(ad_spend: DataFrame, touchpoints: DataFrame,
                         conversions: DataFrame) -> DataFrame:
    def lagged(df: DataFrame, name: str, happened) -> DataFrame:
        lag = F.unix_micros("ingested_at") - F.unix_micros(happened)
        return df.select(F.lit(name).alias("table_name"), lag.alias("_lag"))
    hour = 3_600_000_000
    rows = (lagged(ad_spend, "ad_spend", F.col("date").cast("timestamp"))
            .unionByName(lagged(touchpoints, "touchpoints", F.col("occurred_at")))
            .unionByName(lagged(conversions, "conversions", F.col("occurred_at"))))
    bucket = (F.when(F.col("_lag") < 0, "negative").when(F.col("_lag") < hour, "under_1h")
              .when(F.col("_lag") < 24 * hour, "under_1d").when(F.col("_lag") < 7 * 24 * hour, "under_7d")
              .otherwise("later"))
    return (rows.groupBy("table_name", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), (F.max("_lag") / float(hour)).alias("max_lag_hours"))
            .orderBy("table_name", "bucket"))


def source_date_range_scan(ad_spend: DataFrame, touchpoints: DataFrame, conversions: DataFrame,
                           start: dt.date, end: dt.date) -> DataFrame:
    """Rows per table whose calendar day lies in [start, end], with extremes.

    The day filter on timestamps is written as a half-open timestamp range so
    it reaches the Parquet scan as a pushed filter (and prunes date partitions
    where the table is partitioned by day).
    """
    lo = F.lit(dt.datetime.combine(start, dt.time.min)).cast("timestamp")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time.min)).cast("timestamp")

    def summarize(df: DataFrame, name: str, day) -> DataFrame:
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                      F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    s = ad_spend.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
    t = touchpoints.where((F.col("occurred_at") >= lo) & (F.col("occurred_at") < hi))
    c = conversions.where((F.col("occurred_at") >= lo) & (F.col("occurred_at") < hi))
    return (summarize(s, "ad_spend", F.col("date"))
            .unionByName(summarize(t, "touchpoints", F.to_date("occurred_at")))
            .unionByName(summarize(c, "conversions", F.to_date("occurred_at"))))


def quarantine_counts(quarantined: DataFrame, sources=("campaigns", "ad_spend", "touchpoints",
                                                       "conversions")) -> DataFrame:
    spark = quarantined.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(sources)], "source string, ord int")
    counts = quarantined.groupBy("source").agg(F.count(F.lit(1)).alias("records"))
    return (names.join(counts, "source", "left")
            .select("source", F.coalesce("records", F.lit(0)).cast("long").alias("records"), "ord")
            .orderBy("ord").drop("ord"))


def attribution_run_stats(results: DataFrame, empty: DataFrame,
                          models=MODEL_NAMES) -> DataFrame:
    spark = results.sparkSession
    names = spark.createDataFrame([(m, i) for i, m in enumerate(models)], "model_name string, ord int")
    stats = (results.groupBy("model_name")
             .agg(F.count_distinct("conversion_id").alias("conversions_scored"),
                  F.count_distinct("touchpoint_id").alias("touchpoints_credited"),
                  F.count(F.lit(1)).alias("rows_written"),
                  F.sum("attributed_revenue").alias("total_revenue")))
    empty_count = empty.agg(F.count(F.lit(1)).alias("empty_journeys"))
    return (names.join(stats, "model_name", "left").crossJoin(empty_count)
            .select("model_name", "ord",
                    F.coalesce("conversions_scored", F.lit(0)).cast("long").alias("conversions_scored"),
                    F.coalesce("touchpoints_credited", F.lit(0)).cast("long").alias("touchpoints_credited"),
                    F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
                    "empty_journeys",
                    F.coalesce("total_revenue", F.lit(0)).cast("decimal(22,2)").alias("total_revenue"))
            .orderBy("ord").drop("ord"))


# DuckDB reference texts.
DATASET_SUMMARY_SQL = """
WITH u AS (SELECT count(DISTINCT user_id) AS users FROM (SELECT user_id FROM touchpoints
                                                       UNION ALL SELECT user_id FROM conversions) x),
c AS (SELECT count(*) AS conversions, count(DISTINCT user_id) AS converting_users,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS revenue FROM conversions),
s AS (SELECT count(*) AS spend_rows, CAST(coalesce(sum(spend), 0) AS DECIMAL(22,2)) AS spend FROM ad_spend)
SELECT (SELECT count(*) FROM campaigns) AS campaigns, s.spend_rows,
       (SELECT count(*) FROM touchpoints) AS touchpoints, c.conversions, u.users, c.converting_users,
       CASE WHEN u.users = 0 THEN 0.0 ELSE c.converting_users / u.users END AS conversion_rate,
       s.spend, c.revenue,
       CASE WHEN s.spend = 0 THEN NULL
            ELSE CAST(round_even(CAST(c.revenue AS DECIMAL(38,10)) / s.spend, 2) AS DECIMAL(38,2)) END AS blended_roas
FROM u, c, s
"""

CHANNEL_BREAKDOWN_SQL = """
WITH ch AS (SELECT channel FROM campaigns UNION SELECT channel FROM touchpoints),
cc AS (SELECT channel, count(*) AS n FROM campaigns GROUP BY 1),
tc AS (SELECT channel, count(*) AS n FROM touchpoints GROUP BY 1),
lt AS (SELECT channel, count(*) AS n FROM (
         SELECT arg_max(channel, (occurred_at, touchpoint_id)) AS channel FROM touchpoints GROUP BY user_id) x
       GROUP BY 1),
sp AS (SELECT c.channel, sum(s.spend) AS spend FROM ad_spend s JOIN campaigns c ON c.external_id = s.campaign_id
       GROUP BY 1)
SELECT ch.channel, CAST(coalesce(cc.n, 0) AS BIGINT) AS campaigns, CAST(coalesce(tc.n, 0) AS BIGINT) AS touchpoints,
       CAST(coalesce(lt.n, 0) AS BIGINT) AS last_touches, CAST(coalesce(sp.spend, 0) AS DECIMAL(22,2)) AS spend
FROM ch LEFT JOIN cc USING (channel) LEFT JOIN tc USING (channel) LEFT JOIN lt USING (channel)
LEFT JOIN sp USING (channel) ORDER BY channel
"""

TOUCHES_BEFORE_CONVERSION_SQL = """
WITH k AS (SELECT c.conversion_id,
                  (SELECT count(*) FROM touchpoints t WHERE t.user_id = c.user_id
                     AND t.occurred_at < c.occurred_at) AS k
           FROM conversions c)
SELECT CASE WHEN k <= 1 THEN '1' WHEN k = 2 THEN '2' ELSE '3+' END AS bucket, count(*) AS conversions
FROM k GROUP BY 1 ORDER BY 1
"""

SPEND_VS_OBSERVED_SQL = """
WITH o AS (SELECT campaign_id, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  count(*) FILTER (WHERE touch_type IN ('impression', 'email_open')) AS observed_impressions,
                  count(*) FILTER (WHERE touch_type IN ('click', 'visit')) AS observed_clicks
           FROM touchpoints WHERE campaign_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT DISTINCT campaign_id, date AS day, impressions, clicks FROM ad_spend)
SELECT o.campaign_id, o.day, o.observed_impressions, o.observed_clicks,
       r.impressions AS reported_impressions, r.clicks AS reported_clicks,
       r.campaign_id IS NULL AS missing_spend,
       r.campaign_id IS NOT NULL AND (r.impressions < o.observed_impressions
                                      OR r.clicks < o.observed_clicks) AS under_reported
FROM o LEFT JOIN r ON r.campaign_id = o.campaign_id AND r.day = o.day
"""

OPENING_CLOSING_CHANNELS_SQL = """
WITH u AS (SELECT user_id, count(*) AS n,
                  arg_min(channel, (occurred_at, touchpoint_id)) AS o,
                  arg_max(channel, (occurred_at, touchpoint_id)) AS c
           FROM touchpoints GROUP BY user_id HAVING count(*) >= 2),
e AS (SELECT o AS channel, 1 AS op, 0 AS cl FROM u UNION ALL SELECT c, 0, 1 FROM u)
SELECT channel, CAST(sum(op) AS BIGINT) AS opening, CAST(sum(cl) AS BIGINT) AS closing
FROM e GROUP BY channel ORDER BY channel
"""

DUPLICATE_KEY_AUDIT_SQL = """
SELECT * FROM (
  SELECT 'campaigns' AS table_name, external_id AS key_value, count(*) AS copies FROM campaigns GROUP BY 2
  UNION ALL SELECT 'ad_spend', campaign_id || '/' || strftime(date, '%Y-%m-%d'), count(*) FROM ad_spend GROUP BY 2
  UNION ALL SELECT 'touchpoints', external_id, count(*) FROM touchpoints GROUP BY 2
  UNION ALL SELECT 'conversions', external_id, count(*) FROM conversions GROUP BY 2) x
WHERE copies > 1 ORDER BY table_name, key_value
"""

COUNTER_IDENTITY_AUDIT_SQL = """
SELECT id, source, status, records_received, records_ingested, records_quarantined,
       records_received - records_ingested - records_quarantined AS gap
FROM ingestion_runs WHERE records_received <> records_ingested + records_quarantined ORDER BY id
"""

OUT_OF_WINDOW_ROWS_SQL = """
SELECT 'touchpoints.occurred_at' AS column_name,
       count(*) FILTER (WHERE CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) NOT BETWEEN DATE '2026-04-01' AND DATE '2026-09-01') AS rows_outside,
       CAST(min(occurred_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS min_value,
       CAST(max(occurred_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS max_value FROM touchpoints
UNION ALL
SELECT 'conversions.occurred_at',
       count(*) FILTER (WHERE CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) NOT BETWEEN DATE '2026-04-01' AND DATE '2026-09-01'),
       CAST(min(occurred_at) AT TIME ZONE 'UTC' AS TIMESTAMP), CAST(max(occurred_at) AT TIME ZONE 'UTC' AS TIMESTAMP) FROM conversions
UNION ALL
SELECT 'ad_spend.date', count(*) FILTER (WHERE date NOT BETWEEN DATE '2026-04-01' AND DATE '2026-09-01'),
       CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP) FROM ad_spend
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (
  SELECT 'ad_spend' AS table_name, epoch_us(ingested_at) - epoch_us(CAST(date AS TIMESTAMP)) AS lag FROM ad_spend
  UNION ALL SELECT 'touchpoints', epoch_us(ingested_at) - epoch_us(occurred_at) FROM touchpoints
  UNION ALL SELECT 'conversions', epoch_us(ingested_at) - epoch_us(occurred_at) FROM conversions)
SELECT table_name,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag < 3600000000 THEN 'under_1h'
            WHEN lag < 86400000000 THEN 'under_1d' WHEN lag < 604800000000 THEN 'under_7d'
            ELSE 'later' END AS bucket,
       count(*) AS rows, max(lag) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY 1, 2 ORDER BY 1, 2
"""

SOURCE_DATE_RANGE_SCAN_SQL = """
SELECT 'ad_spend' AS table_name, count(*) AS rows, min(date) AS first_day, max(date) AS last_day
FROM ad_spend WHERE date BETWEEN DATE '2026-08-01' AND DATE '2026-08-07'
UNION ALL
SELECT 'touchpoints', count(*), min(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)), max(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE))
FROM touchpoints WHERE CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-08-01' AND DATE '2026-08-07'
UNION ALL
SELECT 'conversions', count(*), min(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)), max(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE))
FROM conversions WHERE CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-08-01' AND DATE '2026-08-07'
"""

QUARANTINE_COUNTS_SQL = """
WITH s(source, ord) AS (VALUES ('campaigns', 0), ('ad_spend', 1), ('touchpoints', 2), ('conversions', 3))
SELECT s.source, CAST(count(q.id) AS BIGINT) AS records
FROM s LEFT JOIN quarantined_records q ON q.source = s.source GROUP BY s.source, s.ord ORDER BY s.ord
"""

ATTRIBUTION_RUN_STATS_SQL = f"""
WITH m(model_name, ord) AS (VALUES ('last_touch', 0), ('first_touch', 1), ('linear', 2),
                                   ('time_decay', 3), ('position_based', 4)),
s AS (SELECT model_name, count(DISTINCT conversion_id) AS cs, count(DISTINCT touchpoint_id) AS tc,
             count(*) AS rw, sum(attributed_revenue) AS rev
      FROM ({RUN_ATTRIBUTION_SQL}) a GROUP BY model_name),
e AS (SELECT count(*) AS n FROM ({EMPTY_JOURNEYS_SQL}) x)
SELECT m.model_name, CAST(coalesce(cs, 0) AS BIGINT) AS conversions_scored,
       CAST(coalesce(tc, 0) AS BIGINT) AS touchpoints_credited, CAST(coalesce(rw, 0) AS BIGINT) AS rows_written,
       e.n AS empty_journeys, CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS total_revenue
FROM m LEFT JOIN s USING (model_name), e ORDER BY m.ord
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH m(model_name, ord) AS (VALUES ('last_touch', 0), ('first_touch', 1), ('linear', 2),
                                   ('time_decay', 3), ('position_based', 4)),
t AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS total_revenue FROM conversions),
u AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS unattributed FROM ({EMPTY_JOURNEYS_SQL}) x),
a AS (SELECT model_name, sum(attributed_revenue) AS attributed FROM ({RUN_ATTRIBUTION_SQL}) r GROUP BY 1)
SELECT m.model_name, t.total_revenue, CAST(coalesce(a.attributed, 0) AS DECIMAL(22,2)) AS attributed,
       u.unattributed,
       CAST(t.total_revenue - coalesce(a.attributed, 0) - u.unattributed AS DECIMAL(23,2)) AS difference
FROM m LEFT JOIN a USING (model_name), t, u ORDER BY m.ord
"""
