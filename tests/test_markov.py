"""Markov attribution against walks followed step by step, and models added by name."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from creditflow.operators import markov
from creditflow.sources.tables import CONVERSIONS, TOUCHPOINTS

START = dt.datetime(2026, 5, 1)


def chance(paths, removed=None):
    """Probability that a walk over the counted steps ends in conversion, followed until next to nothing is left."""
    steps = {}
    for path in paths:
        for a, b in zip(["(start)", *path], path):
            steps.setdefault(a, Counter())[b] += 1
    alive, converted = {"(start)": 1.0}, 0.0
    while sum(alive.values()) > 1e-15:
        onward = Counter()
        for place, share in alive.items():
            for to, times in steps[place].items():
                part = share * times / steps[place].total()
                if to == "(won)":
                    converted += part
                elif to not in ("(lost)", removed):
                    onward[to] += part
        alive = onward
    return converted


def expected_effects(touches, orders):
    """removal effect per channel and revenue of the non-empty journeys, from plain rows."""
    paths, revenue, buyers = [], Decimal(0), {o[2] for o in orders}
    line = sorted(touches, key=lambda t: (t[6], t[0]))
    for order in orders:
        path = [t[4] for t in line if t[2] == order[2] and order[3] - dt.timedelta(days=30) <= t[6] <= order[3]]
        if path:
            paths.append([*path, "(won)"])
            revenue += order[4]
    for user in {t[2] for t in touches} - buyers:
        paths.append([*(t[4] for t in line if t[2] == user), "(lost)"])
    whole = chance(paths)
    channels = {c for path in paths for c in path} - {"(won)", "(lost)"}
    return {c: 1 - chance(paths, c) / whole for c in channels}, float(revenue)


@pytest.mark.parametrize("hot_user_rows", [1_000_000, 6])
def test_removal_effects_equal_a_plain_walk(spark, hot_user_rows):
    rng = random.Random(4)
    touches, orders = [], []
    for n in range(400):  # invented users: the first one has a quarter of all touches, and some never buy
        user = f"u{0 if n % 4 == 0 else rng.randrange(1, 60)}"
        channel = "lost_only" if user == "u59" else rng.choice(["email", "Email", "search", "social", "display"])
        touches.append((n, f"t{n}", user, None, channel, "click", START + dt.timedelta(hours=rng.randrange(1500)), START))
    for n in range(40):
        orders.append((n, f"o{n}", f"u{rng.randrange(1, 40)}", START + dt.timedelta(hours=rng.randrange(1700)),
                       Decimal(rng.randrange(9999)) / 100, "USD", START))
    steps = markov.channel_steps(spark.createDataFrame(touches, TOUCHPOINTS), spark.createDataFrame(orders, CONVERSIONS),
                                 hot_user_rows=hot_user_rows)
    rows = markov.markov_attribution(steps).collect()
    effects, revenue = expected_effects(touches, orders)
    assert {r.channel for r in rows} == set(effects) and len(effects) > 4
    assert all(r.removal_effect == pytest.approx(effects[r.channel], abs=1e-9) for r in rows)
    assert sum(r.share for r in rows) == pytest.approx(1)
    assert sum(r.attributed_revenue for r in rows) == pytest.approx(revenue)


def test_no_journeys_no_channels(spark):
    touches = spark.createDataFrame([(1, "t", "u", None, "email", "click", START, START)], TOUCHPOINTS)
    for t in (touches, touches.limit(0)):
        assert not markov.markov_attribution(markov.channel_steps(t, spark.createDataFrame([], CONVERSIONS))).collect()
