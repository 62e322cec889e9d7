"""The latest fact before each row, against a plain search. All rows are made up."""

import random

import pytest

from fareflow.operators.asof import latest_before


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_latest_before_equals_plain_search(spark, partitions):
    draw = random.Random(partitions)
    # Two thirds of all rows have one key, so it spans many ranges.
    key = lambda: draw.choice(["hot"] * 6 + ["a", "b", None])
    facts = {(key(), draw.choice([None, *range(300)])): draw.random() for _ in range(150)}
    asks = [(n, key(), draw.choice([None, *range(-5, 310)])) for n in range(400)]
    found = latest_before(
        spark.createDataFrame(asks, "n int, key string, at int"),
        spark.createDataFrame([(k, t, v) for (k, t), v in facts.items()], "key string, at int, value double"),
        ["key"], "at", ["value"], partitions,
    )
    want = {}
    for n, k, t in asks:
        times = [u for (f, u) in facts if None not in (k, t, u) and f == k and u <= t]
        want[n] = facts[k, max(times)] if times else None
    assert {r["n"]: r["value"] for r in found.collect()} == want and found.count() == len(asks)


def test_no_facts(spark):
    asks = spark.createDataFrame([(1, "a", 5)], "n int, key string, at int")
    none = spark.createDataFrame([], "key string, at int, value double")
    assert [tuple(r) for r in latest_before(asks, none, ["key"], "at", ["value"]).collect()] == [(1, "a", 5, None)]
