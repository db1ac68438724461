"""Approximate reach and quantiles stay inside their stated error."""

import math

from pyspark.sql import functions as F

from creditflow import jobs
from creditflow.operators import approx as X
from creditflow.operators import journeys as J
from creditflow.sources.tables import read_table

from tables import data_dir


def test_distinct_users_within_bounds(spark):
    base = data_dir("sf0.01")
    got = {r.channel: r for r in jobs.approx_distinct_users_by_channel(spark, base).collect()}
    t = read_table(spark, base, "touchpoints")
    exact = {r.channel: (r.n, r.u) for r in
             t.groupBy("channel").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_distinct("user_id").alias("u")).collect()}
    assert set(got) == set(exact)
    for ch, (n, u) in exact.items():
        assert got[ch].touchpoints == n
        if u < 100:
            assert got[ch].users == u
        else:
            assert abs(got[ch].users - u) <= 0.05 * u


def rank_ok(values, v, q):
    """Some element equal to v has a 1-based rank within q*N +- 0.01*N."""
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= 0.01 * n for r in ranks)


def test_journey_length_quantiles(spark):
    base = data_dir("sf0.01")
    row = jobs.approx_journey_length_quantiles(spark, base).collect()[0]
    sizes = sorted(r.n for r in jobs.journeys(spark, base).where(F.col("pos") == 1)
                   .select("n").collect())
    assert row.journeys == len(sizes) and row.max_n == sizes[-1]
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert rank_ok(sizes, v, q), (q, v)


def test_time_to_convert_quantiles(spark):
    base = data_dir("sf0.01")
    j = jobs.journeys(spark, base).where(F.col("pos") == 1).select("channel", "hours_before")
    groups = {}
    for r in j.collect():
        groups.setdefault(r.channel, []).append(r.hours_before)
    got = {r.channel: r for r in X.approx_time_to_convert_quantiles(
        jobs.journeys(spark, base)).collect()}
    for ch, values in groups.items():
        values.sort()
        n = len(values)
        assert got[ch].journeys == n
        for q, v in ((0.5, got[ch].p50_hours), (0.9, got[ch].p90_hours)):
            if n < 100:
                assert v == values[math.ceil(q * n) - 1], (ch, q)
            else:
                assert rank_ok(values, v, q), (ch, q)
