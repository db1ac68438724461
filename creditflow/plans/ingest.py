"""Ingestion of landed feed pages into the stored tables.

Per source: pick the deliveries before the cut-off, read each page once,
validate every record, drop earlier duplicates of a key (last arrival
wins), check campaign references, upsert the survivors into a new table
snapshot, append rejected records to the quarantine with their raw payload
and reason, and append one ``ingestion_runs`` row with its counters.

Every counter comes from one aggregate over per-record outcomes, so
``received = ingested + quarantined`` holds by construction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators import load as L
from creditflow.operators import validate as V
from creditflow.sources import feed
from creditflow.sources.store import TableStore
from creditflow.sources.tables import INGESTION_RUNS, SOURCES

OUTCOME_COUNTERS = ("records_received", "records_ingested", "records_quarantined", "inserted",
                    "updated", "duplicates")


def _wall_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class LoadSettings:
    """When a load takes place, in UTC. By default it is now, and every
    delivery counts; with a ``cutoff``, deliveries that started at or after it
    only serve to repair missing parents."""
    now: dt.datetime = field(default_factory=_wall_clock)   # validation clock
    load_time: dt.datetime | None = None    # ingested_at / created_at of loaded rows
    cutoff: dt.datetime | None = None

    def load_time_col(self):
        t = self.load_time or self.now
        return F.lit(t).cast("timestamp")


def check_sources(sources: Sequence[str] | None) -> list[str]:
    """Canonical dependency order whatever the requested order."""
    if sources is None:
        return list(SOURCES)
    unknown = [s for s in sources if s not in SOURCES]
    if unknown:
        raise ValueError(f"unknown sources: {unknown}")
    return [s for s in SOURCES if s in set(sources)]


def source_records(feed_pages: DataFrame, source: str, settings: LoadSettings,
                   before: bool = True) -> DataFrame:
    pages = feed.select_deliveries(feed_pages, settings.cutoff, before=before, source=source)
    return feed.unnest_records(pages)


def _to_table(source: str, survivors: DataFrame, load_time) -> tuple[DataFrame, tuple, tuple, str | None, dict]:
    """Map validated survivors to table columns; returns (frame, table keys,
    kept columns, id column, values for new keys)."""
    if source == "campaigns":
        df = survivors.select(F.col("campaign_id").alias("external_id"), "name", "channel", "platform",
                              F.lit(None).cast("timestamp").alias("created_at"))
        return df, ("external_id",), ("created_at",), None, {"created_at": load_time}
    if source == "ad_spend":
        df = survivors.select("campaign_id", "date", "spend", "impressions", "clicks",
                              load_time.alias("ingested_at"))
        return df, ("campaign_id", "date"), (), None, {}
    if source == "touchpoints":
        df = survivors.select(F.lit(None).cast("long").alias("touchpoint_id"),
                              F.col("event_id").alias("external_id"), "user_id",
                              F.when(F.col("organic"), F.lit(None)).otherwise(F.col("campaign_id"))
                              .alias("campaign_id"),
                              "channel", "touch_type", "occurred_at", load_time.alias("ingested_at"))
        return df, ("external_id",), ("touchpoint_id",), "touchpoint_id", {}
    if source == "conversions":
        df = survivors.select(F.lit(None).cast("long").alias("conversion_id"),
                              F.col("order_id").alias("external_id"),
                              F.col("customer_id").alias("user_id"), "occurred_at", "revenue",
                              "currency", load_time.alias("ingested_at"))
        return df, ("external_id",), ("conversion_id",), "conversion_id", {}
    raise ValueError(source)


@dataclass
class SourceLoad:
    """Lazy frames of one source's load; nothing runs until written."""
    table: DataFrame          # complete new table with _matched flag
    quarantine: DataFrame     # source, raw_payload, error_reason (+ arrival columns)
    outcomes: DataFrame       # one row per received record with its outcome


def rejects(source: str, validated: DataFrame) -> DataFrame:
    """Records that validation rejects, with payload and reason."""
    return validated.where(~F.col("valid")).select(
        *L.ARRIVAL, F.lit(source).alias("source"), F.col("payload").alias("raw_payload"), "error_reason")


def plan_source_load(source: str, validated: DataFrame, stored: DataFrame, campaigns: DataFrame,
                     settings: LoadSettings, materialize=None) -> SourceLoad:
    """Lazy load plan from validated records (see validate_records).

    ``materialize`` (optional) writes the deduplicated, checked survivors
    once; the table, the quarantine and the counters all read them.
    """
    keys = V.NATURAL_KEYS[source]
    valid = validated.where(F.col("valid")).drop("record", "bad_fields", "error_reason")
    if source not in ("ad_spend", "touchpoints"):
        valid = valid.drop("payload")   # only orphans are quarantined after validation
    survivors = L.dedupe_last_wins(valid, keys)
    if source in ("ad_spend", "touchpoints"):
        organic = F.col("organic") if source == "touchpoints" else None
        survivors = L.campaign_split(survivors, campaigns, organic)
    else:
        survivors = survivors.withColumn("split", F.lit("known"))
    if materialize is not None:
        survivors = materialize(survivors)
    loadable = survivors.where(F.col("split") != "orphan")
    frame, tkeys, kept, id_col, new_vals = _to_table(source, loadable, settings.load_time_col())
    table = L.merge_snapshot(stored, frame, tkeys, kept, id_col, new_vals)

    quarantine = rejects(source, validated)
    if source in ("ad_spend", "touchpoints"):
        quarantine = quarantine.unionByName(survivors.where(F.col("split") == "orphan").select(
            *L.ARRIVAL, F.lit(source).alias("source"), F.col("payload").alias("raw_payload"),
            L.orphan_reason(source).alias("error_reason")))

    # per-record outcome: invalid / duplicate / orphan / inserted / updated
    present = (stored.select(*tkeys).join(frame.select(*tkeys), list(tkeys), "left_semi").distinct()
               .withColumn("_m", F.lit(True)))
    surv_keys = survivors.select(*keys, "split", "_copies")
    rename = dict(zip(keys, tkeys))
    surv_keys = surv_keys.select(*[F.col(k).alias(rename[k]) for k in keys], "split", "_copies")
    outcome_rows = surv_keys.join(present, list(tkeys), "left").select(
        F.when(F.col("split") == "orphan", "orphan")
        .when(F.col("_m"), "updated").otherwise("inserted").alias("outcome"),
        (F.col("_copies") - 1).alias("dups"))
    outcomes = outcome_rows.agg(
        F.count(F.when(F.col("outcome") == "orphan", 1)).alias("orphans"),
        F.count(F.when(F.col("outcome") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("outcome") == "updated", 1)).alias("updated"),
        F.coalesce(F.sum("dups"), F.lit(0)).alias("duplicates")).crossJoin(
        validated.agg(F.count(F.lit(1)).alias("records_received"),
                      F.count(F.when(~F.col("valid"), 1)).alias("invalid")))
    outcomes = outcomes.select(
        "records_received",
        (F.col("inserted") + F.col("updated") + F.col("duplicates")).alias("records_ingested"),
        (F.col("invalid") + F.col("orphans")).alias("records_quarantined"),
        "inserted", "updated", "duplicates")
    return SourceLoad(table, quarantine, outcomes)


def run_row(store: TableStore, source: str, counters: DataFrame | None, status_failed: bool,
            started_at: dt.datetime, error: str | None, retries: int = 0) -> DataFrame:
    """The ingestion_runs row of one source as a one-row frame."""
    spark = store.spark
    base = store.next_id("ingestion_runs")
    if counters is None:
        counters = spark.createDataFrame([(0, 0, 0)], "records_received long, records_ingested long,"
                                                      " records_quarantined long")
    status = (F.lit("failed") if status_failed or error else
              F.when(F.col("records_quarantined") > 0, "partial").otherwise("success"))
    return counters.crossJoin(base).select(
        (F.col("_base") + 1).alias("id"), F.lit(source).alias("source"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.current_timestamp().alias("finished_at"), status.alias("status"),
        F.col("records_received").cast("long"), F.col("records_ingested").cast("long"),
        F.col("records_quarantined").cast("long"), F.lit(retries).cast("long").alias("retry_count"),
        F.lit(error).cast("string").alias("error_message"))


def append_quarantine(store: TableStore, quarantine: DataFrame, run_id_df: DataFrame,
                      quarantined_at) -> None:
    base = store.next_id("quarantined_records")
    rows = (quarantine.crossJoin(base).crossJoin(run_id_df)
            .select((F.col("_base") + 1 + F.monotonically_increasing_id()).alias("id"),
                    F.col("_run_id").alias("ingestion_run_id"), "source", "raw_payload",
                    "error_reason", quarantined_at.alias("quarantined_at")))
    store.append("quarantined_records", rows)


def _delivery_status(parsed: DataFrame) -> tuple[bool, int]:
    """(some delivery failed the page audit, total retries) - one small row,
    from pages already parsed by ``feed.latest_pages``."""
    audit = feed.audit_parsed(parsed).agg(
        F.coalesce(F.max(F.col("status") == "failed"), F.lit(False)).alias("failed"),
        F.coalesce(F.sum("retries"), F.lit(0)).alias("retries")).first()
    return bool(audit["failed"]), int(audit["retries"])


def finish_source(store: TableStore, source: str, validated: DataFrame, settings: LoadSettings,
                  stopped: bool, retries: int, started: dt.datetime) -> DataFrame:
    """Dedupe, check, upsert, quarantine and record the run of validated
    records; all table changes become visible together."""
    spark = store.spark
    with store.unit():
        plan = plan_source_load(source, validated, store.read(source), store.read("campaigns"),
                                settings, lambda df: store.scratch(f"{source}-survivors", df))
        # counters first (they read the current snapshot), then the new snapshot
        counters = plan.outcomes.collect()[0].asDict()  # one aggregate row
        run_id = int(store.next_id("ingestion_runs").first()["_base"]) + 1
        status = ("failed" if stopped else
                  "partial" if counters["records_quarantined"] > 0 else "success")
        run = spark.createDataFrame(
            [(run_id, source, started, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status,
              counters["records_received"], counters["records_ingested"],
              counters["records_quarantined"], retries, None)], INGESTION_RUNS)
        append_quarantine(store, plan.quarantine,
                          spark.createDataFrame([(run_id,)], "_run_id long"),
                          settings.load_time_col())
        store.write(source, plan.table.drop("_matched"))
        store.append("ingestion_runs", run)
    return spark.createDataFrame([{**counters, "status": status}]).select(
        *OUTCOME_COUNTERS, "status")


def _failed_source(store: TableStore, source: str, validated: DataFrame | None,
                   settings: LoadSettings, started: dt.datetime, error: str) -> DataFrame:
    """Record a load that failed: what had arrived and been rejected by then
    is counted and quarantined, nothing is loaded."""
    received = rejected = 0
    if validated is not None:
        received, rejected = validated.agg(F.count("*"), F.count_if(~F.col("valid"))).first()
    counters = store.spark.createDataFrame(
        [(received, 0, rejected)], "records_received long, records_ingested long, records_quarantined long")
    with store.unit():
        run = run_row(store, source, counters, True, started, error)
        run = store.spark.createDataFrame(run.collect(), run.schema)  # one row
        if rejected:
            append_quarantine(store, rejects(source, validated), run.select(F.col("id").alias("_run_id")),
                              settings.load_time_col())
        store.append("ingestion_runs", run)
    return store.spark.createDataFrame(
        [(received, 0, rejected, 0, 0, 0, "failed")],
        "records_received long, records_ingested long, records_quarantined long, inserted long, "
        "updated long, duplicates long, status string")


def ingest_source(store: TableStore, source: str, settings: LoadSettings,
                  strict: bool = False) -> DataFrame:
    """Load one source; returns its one-row counter frame (with status).

    A failure while loading is isolated: the run is recorded as failed with
    its rejects and counters, and the table keeps its previous snapshot. With
    ``strict`` the error is then raised.
    """
    started, validated = _wall_clock(), None
    pages = feed.select_deliveries(store.read("feed_pages"), settings.cutoff, before=True,
                                   source=source)
    try:
        # parse every page once; the audit and the records both read it
        parsed = store.scratch(f"{source}-pages", feed.latest_pages(pages))
        stopped, retries = _delivery_status(parsed)
        # validate once and keep the result as a table: it feeds the load,
        # the quarantine and the counters, and cuts the lineage
        validated = store.scratch(f"{source}-validated", V.validate_records(
            feed.unnest_parsed(parsed), source, settings.now).drop("record"))
        out = finish_source(store, source, validated, settings, stopped, retries, started)
    except Exception as exc:  # one bad source must not stop the others
        out = _failed_source(store, source, validated, settings, started, f"{type(exc).__name__}: {exc}")
        if strict:
            raise
    return out.select(F.lit(source).alias("source"), *OUTCOME_COUNTERS, "status")


# A chunk is a pass over the pages and some jobs of its own, so larger feeds get larger chunks
MOST_CHUNKS = 8


class StopRequested(RuntimeError):
    """Raised by a resumable load asked to stop after some chunks."""


def ingest_resumable(store: TableStore, source: str, settings: LoadSettings,
                     pages_per_chunk: int = 8, stop_after_chunks: int | None = None) -> DataFrame:
    """Load one source in page chunks whose progress survives a restart.

    The pages there are at the first start are dealt into chunks of about
    ``pages_per_chunk`` pages, or into ``MOST_CHUNKS`` larger ones, and validated
    chunk by chunk; every finished chunk appends its validated records to a
    state table and records its index in the store, in one unit. A restarted
    job skips finished chunks. When all chunks are done the source is
    finished exactly like ``ingest_source`` (dedupe over the whole delivery,
    campaign check, upsert, one quarantine row per rejected record, one run
    row with the counters of the whole delivery).
    """
    state = f"resume_{source}_validated"
    meta_key = f"resume:{source}"
    progress = dict(store.meta.get(meta_key) or {"done": [], "started": None, "finished": False})
    if progress["finished"]:
        return store.read(source)
    started = (dt.datetime.fromisoformat(progress["started"]) if progress["started"]
               else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    progress["started"] = started.isoformat()
    landed = f"resume_{source}_pages"
    if not store.parts(landed):
        pages = feed.select_deliveries(store.read("feed_pages"), settings.cutoff, before=True, source=source)
        progress["chunks"] = min(-(-pages.count() // pages_per_chunk), MOST_CHUNKS)
        chunk = F.pmod(F.xxhash64("delivery_id", "page"), F.lit(max(progress["chunks"], 1)))
        with store.unit():
            store.write_state(landed, pages.withColumn("chunk", chunk))
            store.meta[meta_key] = progress
    pages = store.read_parts(landed)
    processed = 0
    for chunk in range(progress["chunks"]):
        if chunk in progress["done"]:
            continue
        if stop_after_chunks is not None and processed >= stop_after_chunks:
            raise StopRequested(f"stopped after {processed} chunk(s)")
        part = pages.where(F.col("chunk") == chunk)
        with store.unit():
            store.append_state(state, V.validate_records(feed.unnest_records(part), source,
                                                         settings.now))
            progress["done"] = [*progress["done"], chunk]
            store.meta[meta_key] = progress
        processed += 1
    stopped, retries = _delivery_status(feed.latest_pages(pages))
    validated = store.read_parts(state)
    if validated is None:   # a delivery without pages
        validated = V.validate_records(feed.unnest_records(pages.limit(0)), source, settings.now)
    with store.unit():
        finish_source(store, source, validated, settings, stopped, retries, started)
        progress["finished"] = True
        store.meta[meta_key] = progress
    return store.read(source)


def run_ingestion(store: TableStore, sources: Sequence[str] | None = None,
                  settings: LoadSettings | None = None, strict: bool = False) -> DataFrame:
    """Ingest sources in dependency order; per-source counters plus a total row.

    A source that fails doesn't stop the others unless ``strict`` is set."""
    settings = settings or LoadSettings()
    ordered = check_sources(sources)
    parts = [ingest_source(store, s, settings, strict) for s in ordered]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = store.spark.createDataFrame(out.collect(), out.schema)  # one row per source
    total = out.agg(F.lit("total").alias("source"),
                    *[F.sum(c).cast("long").alias(c) for c in OUTCOME_COUNTERS],
                    F.lit(None).cast("string").alias("status"))
    return out.unionByName(total)
