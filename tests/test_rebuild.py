"""Loads that fail, tables stored as folders, partial rebuilds and run comparisons."""

import datetime as dt
import json
from decimal import Decimal

from tables import data_dir

from creditflow import jobs
from creditflow.operators import analytics as A
from creditflow.operators import journeys as J
from creditflow.operators import models as M
from creditflow.operators import reviews as R
from creditflow.plans import ingest as IN
from creditflow.plans import rebuild as RB
from creditflow.session import new_work_dir
from creditflow.sources.store import TableStore
from creditflow.sources.tables import AD_SPEND, CAMPAIGNS, CONVERSIONS, FEED_PAGES, SCHEMAS, TOUCHPOINTS

NOW = dt.datetime(2026, 8, 20, 12)


def landed(spark, fetched_at, **sources):
    """One delivery of one page per source, holding the given invented records."""
    rows = [(n, source, 1, 1, fetched_at, json.dumps({"data": records, "page": 1, "total_pages": 1, "has_more": False}))
            for n, (source, records) in enumerate(sources.items(), 1)]
    folder = new_work_dir(spark, "landed")
    spark.createDataFrame(rows, FEED_PAGES).write.parquet(folder)
    return folder


def campaign(name):
    return {"campaign_id": name, "campaign_name": name, "channel": "email", "platform": "post"}


def test_a_delivery_of_today_loads_with_default_settings(spark):
    today = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store = TableStore(spark, new_work_dir(spark, "today"), {"feed_pages": landed(
        spark, today, campaigns=[campaign("C1")],
        touchpoints=[{"event_id": "T1", "user_id": "U", "campaign_id": "C1", "channel": "email", "event_type": "click",
                      "timestamp": today.isoformat() + "Z"}])})
    rows = {r.source: r for r in IN.run_ingestion(store).collect()}
    assert (rows["campaigns"].records_ingested, rows["touchpoints"].records_ingested) == (1, 1)
    assert store.read("touchpoints").count() == 1


def test_a_failed_load_keeps_its_rejects_and_counters(spark):
    feed = landed(spark, NOW, campaigns=[campaign("C1"), campaign("C2"), campaign(None)],
                  conversions=[{"order_id": "O", "customer_id": "U", "amount": 5, "currency": "EUR",
                                "created_at": "2026-08-19T00:00:00Z"}])
    store = TableStore(spark, new_work_dir(spark, "failing"), {"feed_pages": feed})
    write = store.write

    def refuse(name, *args, **options):
        if name == "campaigns":
            raise OSError("disk full")
        return write(name, *args, **options)

    store.write = refuse
    rows = {r.source: r for r in IN.run_ingestion(store, settings=IN.LoadSettings(now=NOW)).collect()}
    assert tuple(rows["campaigns"])[1:] == (3, 0, 1, 0, 0, 0, "failed")
    assert rows["conversions"].records_ingested == 1 and rows["total"].records_received == 4
    reject = store.read("quarantined_records").collect()
    assert [r.source for r in reject] == ["campaigns"] and "must not be null" in reject[0].error_reason
    run = store.read("ingestion_runs").where("source = 'campaigns'").first()
    assert run.status == "failed" and "disk full" in run.error_message and run.id == reject[0].ingestion_run_id
    assert store.read("campaigns").count() == 0


def test_streamed_attribution_reads_tables_stored_as_folders(spark):
    base, folder = data_dir("sf0.001"), new_work_dir(spark, "folders")
    for name in ("touchpoints", "conversions"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(2).write.parquet(f"{folder}/{name}.parquet")
    rows = {tuple(r) for r in jobs.streaming_attribution(spark, folder).collect()}
    assert rows and rows == {tuple(r) for r in jobs.attribution_rows(spark, base).collect()}


def test_reviews_by_hand(spark):
    """Two invented customers: Dee buys in July after an email, and again in
    August after a search; Eli buys in August without any touch."""
    at = lambda month, day: dt.datetime(2026, month, day, 10)
    touches = spark.createDataFrame([(1, "e1", "dee", "email", "email", "click", at(7, 1), NOW),
                                     (2, "e2", "dee", None, "search", "click", at(8, 9), NOW)], TOUCHPOINTS)
    orders = spark.createDataFrame([(1, "o1", "dee", at(7, 2), Decimal("30.00"), "EUR", NOW),
                                    (2, "o2", "dee", at(8, 10), Decimal("20.00"), "EUR", NOW),
                                    (3, "o3", "eli", at(8, 11), Decimal("9.00"), "EUR", NOW)], CONVERSIONS)
    campaigns = spark.createDataFrame([("email", "email", "email", "post", NOW)], CAMPAIGNS)
    spend = spark.createDataFrame([("email", dt.date(2026, 7, 5), Decimal("12.00"), 9, 1, NOW)], AD_SPEND)
    journeys = J.assemble_journeys(touches, orders)
    results = M.attribute_enriched(journeys)

    cohorts = R.acquisition_cohorts(journeys, orders, spend, campaigns).orderBy("cohort_month", "months_since").collect()
    assert [(r.cohort_month.month, r.channel, r.months_since, r.customers, r.buyers, str(r.revenue),
             str(r.acquisition_cost)) for r in cohorts] == [
        (7, "email", 0, 1, 1, "30.00", "12.00"), (7, "email", 1, 1, 1, "20.00", "12.00"), (8, None, 0, 1, 1, "9.00", "0.00")]

    july, august = ((dt.date(2026, m, 1), dt.date(2026, m, 31)) for m in (7, 8))
    rows = {r.channel: r for r in R.period_over_period(results, spend, campaigns, july, august)
            .where("model_name = 'linear'").collect()}
    assert (str(rows["email"].revenue_change), str(rows["email"].roas_before)) == ("-30.00", "2.50")
    assert (str(rows["search"].revenue_after), rows["search"].roas_after) == ("20.00", None)

    earlier = results.where("conversion_id = 1")
    assert {r.change for r in R.attribution_changes(earlier, results).collect()} == {"added"}
    assert {r.change for r in R.attribution_changes(results, earlier).collect()} == {"removed"}
    assert R.attribution_changes(results, results).count() == 0
    counts = R.attribution_change_counts(earlier, results).collect()
    assert sum(r.rows for r in counts if r.change == "unchanged") == earlier.count()
    assert sum(r.rows for r in counts) == results.count()
    detail = R.top_journey_touches(results, touches, "linear", 1).collect()
    assert [(r.rank, r.pos, r.channel, str(r.attributed_revenue)) for r in detail] == [(1, 1, "email", "30.00")]

    decay = R.time_decay_sensitivity(journeys, (7, 30), (1, 168)).groupBy("lookback_days", "half_life_hours").agg(
        {"attributed_revenue": "sum"}).collect()
    assert {str(r[2]) for r in decay} == {"50.00"} and len(decay) == 4


def test_an_empty_quarantine_has_a_total(spark):
    rows = A.quarantine_breakdown(spark.createDataFrame([], SCHEMAS["quarantined_records"])).collect()
    assert [tuple(r) for r in rows] == [("total", None, None, 0)]


def touch(event, campaign_id, day):
    return {"event_id": event, "user_id": "U", "campaign_id": campaign_id, "channel": "email", "event_type": "click",
            "timestamp": f"2026-08-{day}T00:00:00Z"}


def test_an_empty_system_is_filled_once_and_orphans_find_their_campaign(spark):
    """Invented deliveries: C2 is missing at first and comes with a later campaigns delivery."""
    first = landed(spark, NOW - dt.timedelta(days=2), campaigns=[campaign("C1")],
                   touchpoints=[touch("T1", "C1", 10), touch("T2", "C2", 11), touch("T3", "C9", 12)],
                   conversions=[{"order_id": "O", "customer_id": "U", "amount": 5, "currency": "EUR",
                                 "created_at": "2026-08-13T00:00:00Z"}])
    again = landed(spark, NOW, campaigns=[campaign("C1") | {"campaign_name": "changed"}, campaign("C2"), campaign(None)])
    folder = new_work_dir(spark, "base")
    spark.read.parquet(first).union(spark.read.parquet(again).selectExpr(
        "delivery_id + 10", "source", "page", "attempt", "fetched_at", "body")).write.parquet(f"{folder}/feed_pages.parquet")
    settings = IN.LoadSettings(now=NOW, cutoff=NOW - dt.timedelta(days=1))
    store = TableStore(spark, new_work_dir(spark, "bootstrap"), {"feed_pages": f"{folder}/feed_pages.parquet"})
    assert [tuple(r) for r in RB.bootstrap_if_empty(store, settings).collect()] == [(True, 0)]
    assert {tuple(r) for r in store.read("campaigns").select("external_id", "name").collect()} == {("C1", "C1"), ("C2", "C2")}
    assert {r.external_id for r in store.read("touchpoints").collect()} == {"T1", "T2"}
    assert "T3" in " ".join(r.raw_payload for r in store.read("quarantined_records").collect())
    assert store.read("attribution_results").count() > 0
    assert [tuple(r) for r in RB.bootstrap_if_empty(store, settings).collect()] == [(False, 2)]
    store.read("campaigns").where("external_id = 'C1'").write.parquet(f"{folder}/campaigns.parquet")
    assert {(r.record_key, r.split) for r in jobs.orphan_campaign_split(spark, folder, settings).collect()} == {
        ("T1", "known"), ("T2", "orphan"), ("T3", "orphan")}
