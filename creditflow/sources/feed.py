"""Landed feed pages: one row per page of an upstream delivery.

A page body is the JSON envelope ``{"data": [...], "page", "per_page",
"total", "total_pages", "has_more"}``. Pages may land more than once (retries,
re-sends); each (delivery_id, page) is read once, from its copy with the
latest ``fetched_at`` and then the highest ``attempt``. Bodies are parsed
with ``try_parse_json`` into a VARIANT, so a cut-off body is simply
unreadable instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Page bodies of one task at a time; they are sorted and parsed in memory
PAGES_PER_TASK = 500


def latest_pages(feed_pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (delivery_id, page): the latest landed copy, parsed.

    An aggregate (max_by) rather than a window, so duplicate landings are
    reduced map-side before the shuffle. The shuffle has an explicit width
    (default: the cluster's parallelism, more for large feeds) because the rows after it are cheap
    to move but expensive to validate: a few large page bodies must not be
    coalesced into a couple of tasks.
    """
    if partitions is None:
        partitions = max(feed_pages.sparkSession.sparkContext.defaultParallelism,
                         -(-feed_pages.count() // PAGES_PER_TASK))
    latest = (feed_pages.repartition(int(partitions), "delivery_id", "page")
              .groupBy("delivery_id", "page")
              .agg(F.max_by(F.struct("source", "fetched_at", "attempt", "body"),
                            F.struct("fetched_at", "attempt")).alias("l"),
                   F.count(F.lit(1)).alias("landings"),
                   F.max("attempt").alias("max_attempt")))
    return latest.select("delivery_id", "page", "l.source", "l.fetched_at", "l.attempt",
                         "landings", "max_attempt",
                         F.try_parse_json("l.body").alias("envelope"))


def delivery_starts(feed_pages: DataFrame) -> DataFrame:
    """First landing time of each delivery."""
    return feed_pages.groupBy("delivery_id").agg(F.min("fetched_at").alias("first_fetched_at"))


def select_deliveries(feed_pages: DataFrame, cutoff: dt.datetime | None = None,
                      before: bool = True, source: str | None = None) -> DataFrame:
    """Pages of deliveries that started before (or at/after) the cut-off."""
    pages = feed_pages if source is None else feed_pages.where(F.col("source") == source)
    if cutoff is None:
        return pages
    starts = delivery_starts(pages)
    cut = F.lit(cutoff).cast("timestamp")
    keep = starts.where(F.col("first_fetched_at") < cut if before else
                        F.col("first_fetched_at") >= cut)
    return pages.join(keep.select("delivery_id"), "delivery_id", "left_semi")


def unnest_records(feed_pages: DataFrame) -> DataFrame:
    """One row per element of each page's data array, with its VARIANT.

    Columns: delivery_id, source, page, position (0-based), record (variant).
    Unreadable bodies and missing, null or non-array data add no rows.
    """
    return unnest_parsed(latest_pages(feed_pages))


def unnest_parsed(pages: DataFrame) -> DataFrame:
    """``unnest_records`` over the output of ``latest_pages``."""
    data = F.try_variant_get("envelope", "$.data", "array<variant>")
    return (pages.select("delivery_id", "source", "page", F.posexplode(data).alias("position", "record"))
            .select("delivery_id", "source", "page", F.col("position").cast("int").alias("position"),
                    "record"))


def unnest_feed_pages(feed_pages: DataFrame) -> DataFrame:
    """Published form: the record as JSON text in ``payload``."""
    return unnest_records(feed_pages).select("delivery_id", "source", "page", "position",
                                             F.to_json("record").alias("payload"))


def page_audit(feed_pages: DataFrame) -> DataFrame:
    """Per delivery: pages, duplicate landings, retries, unreadable pages,
    records, expected pages, gaps, early stop and a status."""
    return audit_parsed(latest_pages(feed_pages))


def audit_parsed(pages: DataFrame) -> DataFrame:
    """``page_audit`` over the output of ``latest_pages``."""
    readable = F.col("envelope").isNotNull()
    data = F.try_variant_get("envelope", "$.data", "array<variant>")
    per_page = pages.select(
        "delivery_id", "source", "page", "landings", "max_attempt", readable.alias("readable"),
        F.coalesce(F.size(data), F.lit(0)).alias("records"),
        F.try_variant_get("envelope", "$.total_pages", "bigint").alias("total_pages"),
        F.try_variant_get("envelope", "$.has_more", "boolean").alias("has_more"))
    agg = per_page.groupBy("delivery_id").agg(
        F.first("source").alias("source"),
        F.count(F.lit(1)).alias("pages_fetched"),
        F.sum("landings").alias("_landed"),
        F.sum(F.col("max_attempt") - 1).alias("retries"),
        F.count(F.when(~F.col("readable"), 1)).alias("bad_pages"),
        F.sum(F.when(F.col("readable"), F.col("records")).otherwise(0)).alias("records_received"),
        F.max(F.when(F.col("readable"), F.col("total_pages"))).alias("expected_pages"),
        F.max("page").alias("_max_page"),
        F.count(F.when(F.col("page") >= 1, 1)).alias("_in_range"),
        F.max_by(F.struct("readable", "has_more"), "page").alias("_last"))
    has_gap = F.col("_in_range") < F.col("_max_page")
    stopped = has_gap | (F.col("_last.readable") & F.coalesce(F.col("_last.has_more"), F.lit(False)))
    return agg.select(
        "delivery_id", "source", "pages_fetched",
        (F.col("_landed") - F.col("pages_fetched")).alias("duplicate_landings"),
        F.col("retries").cast("long").alias("retries"), "bad_pages",
        F.col("records_received").cast("long").alias("records_received"),
        F.col("expected_pages").cast("long").alias("expected_pages"),
        has_gap.alias("has_gap"), stopped.alias("stopped_early"),
        F.when(stopped | (F.col("bad_pages") > 0), "failed").otherwise("ok").alias("status"))
