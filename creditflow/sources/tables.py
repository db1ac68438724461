"""Declared schemas of the stored tables and typed readers.

Nothing is inferred: every table is read with its declared schema so a
drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
CREDIT = T.DecimalType(8, 6)

CAMPAIGNS = T.StructType([
    T.StructField("external_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

AD_SPEND = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("spend", MONEY),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TOUCHPOINTS = T.StructType([
    T.StructField("touchpoint_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("touch_type", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CONVERSIONS = T.StructType([
    T.StructField("conversion_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("revenue", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

ATTRIBUTION_RESULTS = T.StructType([
    T.StructField("conversion_id", T.LongType()),
    T.StructField("touchpoint_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("credit", CREDIT),
    T.StructField("attributed_revenue", MONEY),
    T.StructField("computed_at", T.TimestampType()),
])

INGESTION_RUNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_received", T.LongType()),
    T.StructField("records_ingested", T.LongType()),
    T.StructField("records_quarantined", T.LongType()),
    T.StructField("retry_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

QUARANTINED_RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ingestion_run_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
])

FEED_PAGES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "campaigns": CAMPAIGNS,
    "ad_spend": AD_SPEND,
    "touchpoints": TOUCHPOINTS,
    "conversions": CONVERSIONS,
    "attribution_results": ATTRIBUTION_RESULTS,
    "ingestion_runs": INGESTION_RUNS,
    "quarantined_records": QUARANTINED_RECORDS,
    "feed_pages": FEED_PAGES,
}

# The seven tables a rebuild owns; feed_pages is input and never emptied.
STORED_TABLES = ("campaigns", "ad_spend", "touchpoints", "conversions",
                 "attribution_results", "quarantined_records", "ingestion_runs")

# Sources in dependency order: campaigns are the parents of spend and touches.
SOURCES = ("campaigns", "ad_spend", "touchpoints", "conversions")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
