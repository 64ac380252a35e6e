"""The nearest earlier or later event of a key against a loop over all pairs, on times made up for the test."""

import datetime as dt
import random

import pytest

from custodia.operators.nearest import nearest

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("later", [False, True])
def test_nearest_equals_a_loop_over_all_pairs(spark, later):
    rng = random.Random(2)
    at = lambda: START + dt.timedelta(seconds=rng.choice([0, 1, 60, 3600]) * rng.randint(0, 40))
    keys = ["busy"] * 8 + ["rare", "alone"]
    events = [(i, rng.choice(keys), at()) for i in range(120)] + [(900, None, START)]
    candidates = [(f"c{i:03}", rng.choice(keys[:-1]), at(), i % 3) for i in range(150)]
    left = spark.createDataFrame(events, "event long, key string, at timestamp")
    right = spark.createDataFrame(candidates, "name string, key string, at timestamp, value long")
    got = {r.event: r.nearest and (r.nearest.name, r.nearest.value) for r in nearest(left, right, ["key"], "at", "name", later, span_seconds=7200).collect()}
    want = {}
    for event, key, time in events:
        met = [(t, n, v) for n, k, t, v in candidates if k == key and (t > time if later else t <= time)]
        want[event] = (min(met) if later else max(met))[1:] if met else None
    assert got == want and sum(v is None for v in want.values()) > 3
