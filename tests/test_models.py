"""Attribution models: golden vectors, exact sums, time decay behaviour."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditflow.operators import journeys as J
from creditflow.operators import models as M
from creditflow.sources.tables import CONVERSIONS, TOUCHPOINTS

T = dt.datetime(2026, 9, 1, 12, 0, 0)


def frames(spark, journeys):
    """journeys: list of (revenue, [hours before conversion, ...])."""
    touches, convs = [], []
    tid = 0
    for cid, (revenue, hours) in enumerate(journeys, start=1):
        user = f"usr_{cid}"
        convs.append((cid, f"ord_{cid}", user, T, Decimal(revenue), "USD", T))
        for h in hours:
            tid += 1
            touches.append((tid, f"evt_{tid}", user, None, "display", "impression",
                            T - dt.timedelta(hours=h), T))
    return spark.createDataFrame(touches, TOUCHPOINTS), spark.createDataFrame(convs, CONVERSIONS)


def credits(spark, hours, model, revenue="100.00"):
    t, c = frames(spark, [(revenue, hours)])
    rows = M.attribute(J.assemble_journeys(t, c), [model]).collect()
    by_touch = {r.touchpoint_id: r for r in rows}
    return [by_touch[i + 1].credit if i + 1 in by_touch else Decimal("0")
            for i in range(len(hours))], rows


GOLDEN = {
    "last_touch": ["0", "0", "0", "1"],
    "first_touch": ["1", "0", "0", "0"],
    "linear": ["0.25", "0.25", "0.25", "0.25"],
    "position_based": ["0.4", "0.1", "0.1", "0.4"],
    "time_decay": ["0.059341", "0.159734", "0.352722", "0.428203"],
}


@pytest.mark.parametrize("model", sorted(GOLDEN))
def test_golden_vector_four_touches(spark, model):
    got, _ = credits(spark, [20 * 24, 10 * 24, 2 * 24, 1], model)
    assert got == [Decimal(x) for x in GOLDEN[model]]


def test_linear_splits_cents_exactly(spark):
    _, rows = credits(spark, [3, 2, 1], "linear", revenue="100.01")
    assert sorted(r.attributed_revenue for r in rows) == [Decimal("33.33"), Decimal("33.34"),
                                                          Decimal("33.34")]


def test_time_decay_one_half_life(spark):
    got, _ = credits(spark, [7 * 24, 0], "time_decay")
    assert got == [Decimal("0.333333"), Decimal("0.666667")]


AMOUNTS = ["0.04", "0.13", "2.50", "19.99", "608.11", "84250.37"]
LENGTHS = [1, 2, 4, 5, 9, 13]


def test_no_unit_or_cent_leaks(spark):
    """Every amount and length, all models: credits sum to 1, cents to revenue."""
    journeys = [(a, [float(5 * k + 1) for k in range(n)]) for a in AMOUNTS for n in LENGTHS]
    t, c = frames(spark, journeys)
    rows = M.attribute(J.assemble_journeys(t, c)).collect()
    sums = {}
    for r in rows:
        s = sums.setdefault((r.conversion_id, r.model_name), [Decimal(0), Decimal(0)])
        s[0] += r.credit
        s[1] += r.attributed_revenue
    assert len(sums) == len(journeys) * 5
    for (cid, model), (credit, revenue) in sums.items():
        assert credit == Decimal("1"), (cid, model)
        assert revenue == Decimal(journeys[cid - 1][0]), (cid, model)


def test_time_decay_favours_recent_and_is_monotonic(spark):
    got, _ = credits(spark, [300, 200, 100, 50, 10], "time_decay")
    assert got == sorted(got)
    assert got[-1] > got[0]


def test_zero_revenue_keeps_credit_rows(spark):
    _, rows = credits(spark, [5, 1], "linear", revenue="0.00")
    assert len(rows) == 2 and all(r.attributed_revenue == 0 for r in rows)


def test_bad_arguments_are_rejected(spark):
    t, c = frames(spark, [("1.00", [1])])
    j = J.assemble_journeys(t, c)
    with pytest.raises(ValueError):
        M.attribute(j, ["no_such_model"])
    with pytest.raises(ValueError):
        M.attribute(j, ["time_decay"], half_life_days=0)


def test_a_registered_model_shares_credit_by_weight(spark):
    M.register_model("near_touches", lambda touch: F.when(touch["hours_before"] < 100, 3 - touch["pos"]))
    got, rows = credits(spark, [200, 50, 40, 30], "near_touches", revenue="10.01")
    assert got == [0, 1, 0, 0]  # weights null, 1, 0 and -1
    assert rows[0].attributed_revenue == Decimal("10.01")
    got, _ = credits(spark, [600, 500, 400, 300, 200, 150], "near_touches")
    assert got == credits(spark, [600, 500, 400, 300, 200, 150], "linear")[0]  # no touch weighs anything
    for name in ("linear", "Two Words", ""):
        with pytest.raises(ValueError):
            M.register_model(name, lambda touch: F.lit(1))
