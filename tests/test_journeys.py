"""Journey assembly and the seeded end-to-end attribution example."""

import datetime as dt
import random
from decimal import Decimal

from creditflow.operators import analytics as A
from creditflow.operators import journeys as J
from creditflow.operators import models as M
from creditflow.sources.tables import AD_SPEND, CAMPAIGNS, CONVERSIONS, TOUCHPOINTS

T = dt.datetime(2026, 9, 1, 12, 0, 0)
D = dt.timedelta


def small_shop(spark):
    """Three invented customers. Ada sees an email, two searches and buys for
    10.00, then buys again the next day; Bo buys after a single banner at the
    very edge of the window; Cy's only touch comes after the order."""
    day = lambda n, hour=9: dt.datetime(2026, 8, n, hour)
    touches = [(1, "ada", "email", day(1)), (2, "ada", "paid_search", day(3)), (3, "ada", "paid_search", day(5)),
               (4, "bo", "display", day(1)), (5, "cy", "social", day(20))]
    orders = [(1, "ada", day(5, 12), "10.00"), (2, "ada", day(6), "0.02"), (3, "bo", day(31), "7.77"),
              (4, "cy", day(19), "5.00")]
    campaigns = spark.createDataFrame([(c, c, c, c, T) for c in ("email", "paid_search", "display")], CAMPAIGNS)
    spend = spark.createDataFrame([("email", dt.date(2026, 8, 1), Decimal("2.00"), 9, 1, T),
                                   ("email", dt.date(2026, 8, 2), Decimal("2.00"), 9, 1, T)], AD_SPEND)
    return (campaigns, spend,
            spark.createDataFrame([(n, f"e{n}", u, c, c, "click", at, T) for n, u, c, at in touches], TOUCHPOINTS),
            spark.createDataFrame([(n, f"o{n}", u, at, Decimal(r), "EUR", T) for n, u, at, r in orders], CONVERSIONS))


def test_small_shop_by_hand(spark):
    campaigns, spend, touches, conversions = small_shop(spark)
    journeys = J.assemble_journeys(touches, conversions)
    results = M.attribute_enriched(journeys)
    money = {}
    for r in results.collect():
        money.setdefault((r.model_name, r.conversion_id), {})[r.touchpoint_id] = str(r.attributed_revenue)
    assert money["last_touch", 1] == {3: "10.00"} and money["first_touch", 2] == {1: "0.02"}
    assert money["linear", 1] == {1: "3.34", 2: "3.33", 3: "3.33"}        # the odd cent goes to the lowest id
    assert money["linear", 2] == {1: "0.01", 2: "0.01", 3: "0.00"}
    assert money["position_based", 1] == {1: "4.00", 2: "2.00", 3: "4.00"}
    assert {model for model, order in money if order == 3} == set(M.MODEL_NAMES)
    assert [r.conversion_id for r in J.empty_journeys(conversions, journeys).collect()] == [4]

    email = next(r for r in A.channel_performance(results, spend, campaigns, "linear").collect() if r.channel == "email")
    assert (email.attributed_revenue, email.spend, email.roas) == (Decimal("3.35"), Decimal("4.00"), Decimal("0.84"))
    assert A.top_journeys(results, conversions, "linear", 1).first().path == "email -> paid_search -> paid_search"


def test_tiny_half_life_gives_all_to_the_nearest_touch(spark):
    _, _, touches, conversions = small_shop(spark)
    late = J.assemble_journeys(touches.where("touchpoint_id = 4 OR touchpoint_id = 1"), conversions)
    rows = M.attribute(late, ["time_decay"], half_life_days=0.001).collect()
    assert {(r.conversion_id, r.touchpoint_id, str(r.credit)) for r in rows} == {
        (1, 1, "1.000000"), (2, 1, "1.000000"), (3, 4, "1.000000")}


def brute_force_pairs(touches, conversions, lookback=D(days=30)):
    out = set()
    for cid, cuser, cat in conversions:
        for tid, tuser, tat in touches:
            if tuser == cuser and cat - lookback <= tat <= cat:
                out.add((cid, tid))
    return out


def test_interval_join_matches_brute_force_with_hot_users(spark):
    """Odd rows included: ties in time, touches exactly on both window
    bounds, a touch after the conversion, and one very hot user salted
    over several buckets."""
    rng = random.Random(7)
    touches, conversions = [], []
    tid = 0
    users = ["usr_hot"] * 400 + [f"usr_{i}" for i in range(60)] * 3
    for u in users:
        tid += 1
        touches.append((tid, u, T - D(seconds=rng.randint(0, 90 * 86400))))
    for cid in range(1, 80):
        u = "usr_hot" if cid % 4 == 0 else f"usr_{rng.randint(0, 70)}"
        conversions.append((cid, u, T - D(seconds=rng.randint(0, 60 * 86400))))
    # exact bounds and a later touch for conversion 1
    c1 = conversions[0]
    for delta in (D(days=30), D(0), -D(seconds=1), D(days=30, microseconds=1)):
        tid += 1
        touches.append((tid, c1[1], c1[2] - delta))
    tdf = spark.createDataFrame(
        [(i, f"evt_{i}", u, None, "display", "impression", t, T) for i, u, t in touches], TOUCHPOINTS)
    cdf = spark.createDataFrame(
        [(i, f"ord_{i}", u, t, Decimal("10.00"), "USD", T) for i, u, t in conversions], CONVERSIONS)
    hot = J.hot_users(tdf, hot_user_rows=50, max_hot_users=10)
    assert hot.count() == 1
    j = J.assemble_journeys(tdf, cdf, hot_user_rows=50, max_hot_users=10)
    got = {(r.conversion_id, r.touchpoint_id) for r in j.collect()}
    assert got == brute_force_pairs(touches, conversions)
    # positions are a permutation 1..n inside every journey
    by_conv = {}
    for r in j.collect():
        by_conv.setdefault(r.conversion_id, []).append((r.pos, r.n))
    for cid, pn in by_conv.items():
        assert sorted(p for p, _ in pn) == list(range(1, pn[0][1] + 1))


def test_heavy_user_path_equals_window_path(spark):
    """Forcing every busy user onto the spread (multi-task) path changes
    nothing in journeys or in any model's rows."""
    import os
    from creditflow.sources.tables import read_table
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t, c = read_table(spark, base, "touchpoints"), read_table(spark, base, "conversions")
    plain = J.assemble_journeys(t, c)
    spread = J.assemble_journeys(t, c, hot_user_rows=40, max_hot_users=200)
    assert "_hot" in spread.columns and spread.where("_hot").count() > 0
    cols = list(J.JOURNEY_COLUMNS)
    assert sorted(plain.select(*cols).collect()) == sorted(spread.select(*cols).collect())
    key = ["conversion_id", "touchpoint_id", "model_name", "credit", "attributed_revenue"]
    assert sorted(M.attribute(plain).select(*key).collect()) == \
        sorted(M.attribute(spread).select(*key).collect())
