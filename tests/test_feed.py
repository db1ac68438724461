"""Landed pages: latest copy wins, unreadable bodies, page audit flags."""

import datetime as dt
import json

from creditflow.sources import feed
from creditflow.sources.tables import FEED_PAGES

T = dt.datetime(2026, 9, 1, 2, 0, 0)


def envelope(records, page, total_pages, has_more):
    return json.dumps({"data": records, "page": page, "per_page": 2, "total": 6,
                       "total_pages": total_pages, "has_more": has_more})


def pages_frame(spark):
    # made-up landings: delivery 1 is complete but page 2 landed twice (the
    # retry carries different content), delivery 2 lost page 2 and its last
    # page says more follows, delivery 3 has a body cut off mid-JSON and a
    # page whose data is null
    r = lambda i: {"event_id": f"evt_{i}", "n": i}
    rows = [
        (1, "touchpoints", 1, 1, T, envelope([r(1), r(2)], 1, 3, True)),
        (1, "touchpoints", 2, 1, T + dt.timedelta(seconds=1), envelope([r(3)], 2, 3, True)),
        (1, "touchpoints", 2, 2, T + dt.timedelta(seconds=5), envelope([r(3), r(4)], 2, 3, True)),
        (1, "touchpoints", 3, 1, T + dt.timedelta(seconds=6), envelope([r(5), r(6)], 3, 3, False)),
        (2, "conversions", 1, 1, T, envelope([r(7)], 1, 3, True)),
        (2, "conversions", 3, 1, T, envelope([r(8)], 3, 3, True)),
        (3, "campaigns", 1, 1, T, '{"data": [{"a": 1}, {"b": nul'),
        (3, "campaigns", 2, 1, T, json.dumps({"data": None, "page": 2, "total_pages": 2,
                                              "has_more": False})),
    ]
    return spark.createDataFrame(rows, FEED_PAGES)


def test_unnest_reads_each_page_once_from_its_latest_copy(spark):
    got = {(r.delivery_id, r.page, r.position): json.loads(r.payload)
           for r in feed.unnest_feed_pages(pages_frame(spark)).collect()}
    assert got[(1, 2, 0)] == {"event_id": "evt_3", "n": 3}
    assert got[(1, 2, 1)] == {"event_id": "evt_4", "n": 4}
    assert len([k for k in got if k[0] == 1]) == 6
    assert not [k for k in got if k[0] == 3]          # unreadable body, null data


def test_page_audit_flags(spark):
    audit = {r.delivery_id: r for r in feed.page_audit(pages_frame(spark)).collect()}
    a1, a2, a3 = audit[1], audit[2], audit[3]
    assert (a1.pages_fetched, a1.duplicate_landings, a1.retries, a1.records_received) == (3, 1, 1, 6)
    assert (a1.has_gap, a1.stopped_early, a1.status, a1.expected_pages) == (False, False, "ok", 3)
    assert (a2.has_gap, a2.stopped_early, a2.status) == (True, True, "failed")
    assert (a3.bad_pages, a3.records_received, a3.status) == (1, 0, "failed")


def test_payload_keeps_null_versus_missing(spark):
    rows = [(9, "touchpoints", 1, 1, T, envelope([{"campaign_id": None, "x": [1, {"y": 2}]},
                                                  {"x": 1.5}], 1, 1, False))]
    got = [json.loads(r.payload) for r in
           feed.unnest_feed_pages(spark.createDataFrame(rows, FEED_PAGES)).orderBy("position").collect()]
    assert got == [{"campaign_id": None, "x": [1, {"y": 2}]}, {"x": 1.5}]


def test_large_feeds_are_parsed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(feed, "PAGES_PER_TASK", 2)
    rows = [(1, "touchpoints", page, 1, T, envelope([{"x": page}], page, 60, page < 60)) for page in range(1, 61)]
    parsed = feed.latest_pages(spark.createDataFrame(rows, FEED_PAGES))
    assert parsed.rdd.getNumPartitions() == 30
