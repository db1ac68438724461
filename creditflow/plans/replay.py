"""Quarantine replay: give rejected records another chance, parents first.

Each round first repairs missing parent campaigns from the fresh campaigns
re-delivery, then re-validates and re-loads every quarantined payload of
campaigns, ad_spend, touchpoints and conversions in that order, exactly as
their ingest jobs would (dedupe in quarantine-id order, campaign check).
A record is recovered when the loader does not reject it, duplicates
included; a still-invalid campaign whose id now exists is recovered too.
Recovered rows leave the quarantine; the others keep their payload and get
the current reason. Rounds stop after one that recovers nothing.

Each round ends with every table written as a new snapshot, which also
cuts the lineage before the next round.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions import validation as VF
from creditflow.operators import load as L
from creditflow.operators import validate as V
from creditflow.plans.ingest import LoadSettings, _to_table, check_sources, run_row
from creditflow.sources import feed
from creditflow.sources.store import TableStore

CAMPAIGN_DEPENDENT = ("ad_spend", "touchpoints")


def fresh_campaigns(validated: DataFrame, campaigns: DataFrame, settings: LoadSettings) -> DataFrame:
    """Campaign rows to insert from validated re-delivered records: valid,
    missing from the table, first arrival per id winning. Stored campaigns
    are never changed."""
    valid = validated.where(F.col("valid"))
    missing = valid.join(campaigns.select(F.col("external_id").alias("campaign_id")),
                         "campaign_id", "left_anti")
    first = L.dedupe_first_wins(missing.select("campaign_id", "name", "channel", "platform",
                                               *L.ARRIVAL), ["campaign_id"])
    return first.select(F.col("campaign_id").alias("external_id"), "name", "channel", "platform",
                        settings.load_time_col().alias("created_at"))


def validate_redelivery(store: TableStore, settings: LoadSettings) -> DataFrame:
    """Validated records of the campaigns re-deliveries (written once)."""
    pages = feed.select_deliveries(store.read("feed_pages"), settings.cutoff, before=False,
                                   source="campaigns")
    return store.scratch("redelivered-campaigns", V.validate_records(
        feed.unnest_records(pages), "campaigns", settings.now).drop("record"))


def repair_parents(store: TableStore, settings: LoadSettings,
                   redelivered: DataFrame | None = None) -> int:
    """Insert re-delivered campaigns missing from the table; returns how many."""
    if redelivered is None:
        redelivered = validate_redelivery(store, settings)
    campaigns = store.read("campaigns")
    new = store.scratch("parent-campaigns", fresh_campaigns(redelivered, campaigns, settings))
    n = new.count()
    if n:
        store.write("campaigns", campaigns.unionByName(new))
    return n


def validate_quarantine(store: TableStore, source: str, settings: LoadSettings) -> DataFrame:
    """Validate every quarantined payload of a source once.

    Validation depends only on the payload and the clock, so the result is
    reused by every round; only the campaign check and the upsert see the
    tables as they change. The quarantine id stands in for the arrival order.
    """
    rows = store.read("quarantined_records").where(F.col("source") == source)
    records = rows.select(F.col("id").alias("delivery_id"), F.lit(0).alias("page"),
                          F.lit(0).alias("position"), "source",
                          F.try_parse_json("raw_payload").alias("record"))
    validated = V.validate_records(records, source, settings.now)
    if source == "campaigns":
        # the raw campaign_id string, to recover a still-invalid campaign
        # payload whose campaign now exists
        raw = VF.field(F.col("record"), "campaign_id")
        validated = validated.withColumn("_raw_id", F.when(VF.json_type(raw) == "STRING",
                                                           VF.as_string(raw)))
    return store.scratch(f"replay-{source}-validated", validated.drop("record"))


def replay_source(store: TableStore, source: str, validated_all: DataFrame,
                  settings: LoadSettings) -> DataFrame:
    """Replay one source's rows still in quarantine.

    Writes the source table when something was recovered and returns the
    per-id outcome (id, recovered, new_reason) as a written frame; the caller
    applies it to the quarantine.
    """
    still = store.read("quarantined_records").where(F.col("source") == source).select(
        F.col("id").alias("delivery_id"))
    validated = validated_all.join(still, "delivery_id", "left_semi")
    keys = V.NATURAL_KEYS[source]
    valid = validated.where(F.col("valid")).drop("bad_fields", "error_reason")
    survivors = L.dedupe_last_wins(valid, keys)
    if source in CAMPAIGN_DEPENDENT:
        organic = F.col("organic") if source == "touchpoints" else None
        survivors = L.campaign_split(survivors, store.read("campaigns"), organic)
    else:
        survivors = survivors.withColumn("split", F.lit("known"))
    survivors = store.scratch(f"replay-{source}-survivors", survivors)
    loadable = survivors.where(F.col("split") != "orphan")
    frame, tkeys, kept, id_col, new_vals = _to_table(source, loadable, settings.load_time_col())
    table = L.merge_snapshot(store.read(source), frame, tkeys, kept, id_col, new_vals)

    # outcome per quarantined id: anything the loader did not reject is
    # recovered, superseded duplicates included
    status = validated.select(F.col("delivery_id").alias("id"), "valid",
                              F.col("error_reason").alias("_reason"),
                              *(["_raw_id"] if source == "campaigns" else []))
    if source in CAMPAIGN_DEPENDENT:
        orphans = survivors.where(F.col("split") == "orphan").select(
            F.col("delivery_id").alias("id"), L.orphan_reason(source).alias("_orphan_reason"))
        status = status.join(orphans, "id", "left")
    else:
        status = status.withColumn("_orphan_reason", F.lit(None).cast("string"))
    recovered = F.col("valid") & F.col("_orphan_reason").isNull()
    if source == "campaigns":
        known = store.read("campaigns").select(F.col("external_id").alias("_raw_id"),
                                               F.lit(True).alias("_exists"))
        status = status.join(known, "_raw_id", "left")
        recovered = recovered | F.coalesce(F.col("_exists"), F.lit(False))
    # the outcome stays lazy: it only reads written frames and the campaign
    # snapshot current now, so counting it and applying it agree
    status = status.select("id", recovered.alias("recovered"),
                           F.coalesce("_orphan_reason", "_reason").alias("new_reason"))
    if not loadable.isEmpty():
        store.write(source, table.drop("_matched"))
    return status


def replay_round(store: TableStore, payloads: dict[str, DataFrame], parents: DataFrame | None,
                 settings: LoadSettings) -> bool:
    """Repair parents, load every source's payloads again and rewrite the
    quarantine without what was recovered. Tells whether anything was."""
    if parents is not None:
        repair_parents(store, settings, parents)
    verdicts = [replay_source(store, source, validated, settings) for source, validated in payloads.items()]
    verdict = store.scratch("replay-verdicts", reduce(DataFrame.unionByName, verdicts))
    if verdict.isEmpty():
        return False
    reason = F.coalesce("new_reason", "error_reason").alias("error_reason")
    store.write("quarantined_records", store.read("quarantined_records").join(verdict, "id", "left")
                .where("recovered IS NOT TRUE")
                .select("id", "ingestion_run_id", "source", "raw_payload", reason, "quarantined_at"))
    return not verdict.where("recovered").isEmpty()


def replay_quarantine(store: TableStore, sources: Sequence[str] | None = None,
                      max_rounds: int = 3, fetch_parents: bool = True,
                      settings: LoadSettings | None = None) -> DataFrame:
    """Replay the quarantine and tell, per source, how many records were
    attempted, recovered and are still there.

    The figures compare the quarantine before and after, so they hold even if
    a round fails; the run is then recorded as failed with its error.
    """
    settings, started, error = settings or LoadSettings(), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), None
    chosen = check_sources(sources)
    waiting = store.scratch("replay-waiting", store.read("quarantined_records")
                            .where(F.col("source").isin(chosen)).select("id", "source"))
    try:
        payloads = {source: validate_quarantine(store, source, settings) for source in chosen}
        needs_parents = fetch_parents and not set(CAMPAIGN_DEPENDENT).isdisjoint(chosen)
        parents = validate_redelivery(store, settings) if needs_parents else None
        for _ in range(max_rounds):
            if not replay_round(store, payloads, parents, settings):
                break
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"

    left = store.read("quarantined_records").select("id", F.lit(1).alias("left"))
    found = (waiting.join(left, "id", "left").groupBy("source")
             .agg(F.count("*").alias("attempted"), F.count("left").alias("still")).collect())  # four rows at most
    by_source = {row.source: (row.attempted, row.attempted - row.still, row.still) for row in found}
    summary = [(source, *by_source.get(source, (0, 0, 0))) for source in chosen]
    totals = tuple(sum(column) for column in list(zip(*summary))[1:])
    counters = store.spark.createDataFrame(
        [totals], "records_received long, records_ingested long, records_quarantined long")
    run = run_row(store, "replay", counters, False, started, error)
    store.append("ingestion_runs", store.spark.createDataFrame(run.collect(), run.schema))
    return store.spark.createDataFrame(
        summary, "source string, attempted long, recovered long, still_quarantined long")
