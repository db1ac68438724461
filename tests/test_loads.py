"""Loads, replay, restartable and streaming jobs end to end on real tables."""

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from creditflow.plans import ingest as IN
from creditflow.plans import replay as RP
from creditflow.sources.store import TableStore
from creditflow.sources.tables import  read_table

from tables import data_dir

FIXED = ["external_id", "user_id", "campaign_id", "channel", "touch_type", "occurred_at"]
RESULT = ["conversion_id", "touchpoint_id", "model_name", "credit", "attributed_revenue"]


def new_store(spark, scale="sf0.01"):
    return TableStore.over_folder(spark, data_dir(scale), tempfile.mkdtemp(prefix="run-"))


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def loaded(spark):
    store = new_store(spark)
    summary = {r.source: r for r in IN.run_ingestion(store).collect()}
    return store, summary


def test_counters_add_up(loaded):
    _, summary = loaded
    for source, r in summary.items():
        assert r.records_received == r.records_ingested + r.records_quarantined, source
        assert r.records_ingested == r.inserted + r.updated + r.duplicates, source
    assert summary["campaigns"].status == "failed"      # its delivery stopped early
    assert summary["total"].status is None


def test_intermediate_tables_hold_each_payload_once(spark, loaded):
    store = loaded[0]
    columns = lambda name: set(spark.read.parquet(f"{store.root}/_work/{name}/v00001").columns)
    assert "payload" in columns("conversions-validated") and "record" not in columns("conversions-validated")
    assert "payload" in columns("touchpoints-survivors") and "payload" not in columns("conversions-survivors")


def test_keys_stay_unique_and_orphans_are_never_nulled(spark, loaded):
    store, _ = loaded
    t = store.read("touchpoints")
    assert t.count() == t.select("external_id").distinct().count()
    assert t.count() == t.select("touchpoint_id").distinct().count()
    q = store.read("quarantined_records")
    orphans = q.where(F.col("error_reason").contains("refusing to null it"))
    assert orphans.count() > 0
    ids = orphans.select(F.get_json_object("raw_payload", "$.event_id").alias("external_id"))
    nulled = t.join(ids, "external_id").where(F.col("campaign_id").isNull()).count()
    stored_before = read_table(spark, data_dir("sf0.01"), "touchpoints")
    organic_before = stored_before.join(ids, "external_id").where(F.col("campaign_id").isNull()).count()
    assert nulled == organic_before


def test_runs_are_recorded_and_second_run_updates_only(spark, loaded):
    store, _ = loaded
    runs = store.read("ingestion_runs").orderBy(F.col("id").desc()).limit(4).collect()
    assert {r.source for r in runs} == {"campaigns", "ad_spend", "touchpoints", "conversions"}
    again = {r.source: r for r in IN.run_ingestion(store).collect()}
    assert again["touchpoints"].inserted == 0
    assert again["conversions"].inserted == 0


def test_resumed_load_equals_uninterrupted(spark):
    settings = IN.LoadSettings()
    once = new_store(spark)
    IN.run_ingestion(once, ["campaigns", "touchpoints"], settings).collect()
    stopped = new_store(spark)
    IN.run_ingestion(stopped, ["campaigns"], settings).collect()
    with pytest.raises(IN.StopRequested):
        IN.ingest_resumable(stopped, "touchpoints", settings, pages_per_chunk=4, stop_after_chunks=3)
    restarted = TableStore(spark, stopped.root)
    IN.ingest_resumable(restarted, "touchpoints", settings, pages_per_chunk=4)
    assert rows(restarted.read("touchpoints"), FIXED) == rows(once.read("touchpoints"), FIXED)
    q1 = once.read("quarantined_records").where(F.col("source") == "touchpoints")
    q2 = restarted.read("quarantined_records").where(F.col("source") == "touchpoints")
    assert rows(q1, ["raw_payload", "error_reason"]) == rows(q2, ["raw_payload", "error_reason"])
    run = restarted.read("ingestion_runs").orderBy(F.col("id").desc()).first()
    assert run.records_received == run.records_ingested + run.records_quarantined


def test_a_resumable_load_has_few_chunks(spark):
    store = new_store(spark)
    IN.ingest_resumable(store, "touchpoints", IN.LoadSettings(), pages_per_chunk=1)
    pages = store.read("feed_pages").where("source = 'touchpoints'").count()
    assert len(store.parts("resume_touchpoints_validated")) <= IN.MOST_CHUNKS < pages


def test_replay_recovers_orphans_and_is_idempotent(spark):
    store = new_store(spark)
    summary = {r.source: r for r in RP.replay_quarantine(store).collect()}
    assert summary["touchpoints"].recovered > 0
    for r in summary.values():
        assert r.attempted == r.recovered + r.still_quarantined
    again = {r.source: r for r in RP.replay_quarantine(store).collect()}
    assert sum(r.recovered for r in again.values()) == 0


def split_files(spark, src, dst, name, col, parts=3):
    """Write a table as several files ordered by ``col`` (test input)."""
    df = read_table(spark, src, name).orderBy(col)
    pdf = df.toPandas()
    step = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{dst}/_tmp_{name}_{i}")
        f = [x for x in os.listdir(f"{dst}/_tmp_{name}_{i}") if x.endswith(".parquet")][0]
        shutil.copy(f"{dst}/_tmp_{name}_{i}/{f}", f"{dst}/{name}-{i}.parquet")
