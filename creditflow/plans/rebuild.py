"""Whole-system jobs: reset, full rebuild and the start-up guard."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.plans.attribution import run_attribution
from creditflow.plans.ingest import LoadSettings, run_ingestion
from creditflow.plans.replay import replay_quarantine
from creditflow.sources.store import TableStore
from creditflow.sources.tables import STORED_TABLES


def reset_tables(store: TableStore) -> DataFrame:
    """Empty the seven stored tables, keeping their schemas (feed untouched)."""
    for name in STORED_TABLES:
        store.empty(name)
    spark = store.spark
    parts = [store.read(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows_after"))
             for n in STORED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_rebuild(store: TableStore, settings: LoadSettings | None = None) -> DataFrame:
    """reset -> ingest every source -> replay the quarantine -> attribution.

    One detail row per stage: stage, status, records_in, records_out, seconds.
    """
    settings = settings or LoadSettings()
    spark = store.spark
    stages = []

    t0 = time.time()
    reset_tables(store)
    stages.append(("reset", "success", 0, 0, time.time() - t0))

    t0 = time.time()
    ing = {r["source"]: r for r in run_ingestion(store, settings=settings).collect()}
    total = ing["total"]
    failed = any(r["status"] == "failed" for k, r in ing.items() if k != "total")
    stages.append(("ingest", "partial" if failed else "success", int(total["records_received"]),
                   int(total["records_ingested"]), time.time() - t0))

    t0 = time.time()
    rep = replay_quarantine(store, settings=settings).collect()
    last = store.read("ingestion_runs").where("source = 'replay'").agg(F.max_by("status", "id")).first()[0]
    stages.append(("replay", last, sum(int(r["attempted"]) for r in rep),
                   sum(int(r["recovered"]) for r in rep), time.time() - t0))

    t0 = time.time()
    conv = store.read("conversions").count()
    rows = run_attribution(store).count()
    stages.append(("attribute", "success", conv, rows, time.time() - t0))
    return spark.createDataFrame(stages, "stage string, status string, records_in long, "
                                         "records_out long, seconds double")


def bootstrap_if_empty(store: TableStore, settings: LoadSettings | None = None) -> DataFrame:
    """Run the full rebuild only when the campaigns table has no rows.

    Emptiness is checked with a one-row probe, not a scan of the table.
    """
    campaigns = store.read("campaigns")
    empty = campaigns.isEmpty()
    before = 0 if empty else campaigns.count()
    if empty:
        full_rebuild(store, settings)
    return store.spark.createDataFrame([(empty, before)], "ran boolean, campaigns_before long")
