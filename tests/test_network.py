"""Connections, nearby airports, overlapping fares, the fare cube and hubs, against plain versions. All rows are made up."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from fareflow.operators import cube, fares, hubs, nearby, overlaps
from fareflow.plans import inputs
from tests import rows as R


def test_pairs_at_a_busy_airport_are_shared_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(fares, "PAIRS_PER_TASK", 20)
    hours = lambda h: str(h * 3600)
    into = [R.itinerary(startingAirport=f"A{n}", destinationAirport="HUB", totalFare=50.0 + n, segmentsDepartureTimeEpochSeconds=hours(1), segmentsArrivalTimeEpochSeconds=hours(h)) for n in range(12) for h in (3, 9, 15)]
    onward = [R.itinerary(startingAirport="HUB", destinationAirport=f"B{n}", totalFare=70.0 - h, segmentsDepartureTimeEpochSeconds=hours(h), segmentsArrivalTimeEpochSeconds=hours(h + 1)) for n in range(12) for h in (6, 12, 18)]
    found = fares.self_transfer_fares(R.itineraries(spark, into + onward))
    assert {tuple(r) for r in found.collect()} == {(f"A{a}", f"B{b}", R.DAY, "HUB", 102.0 + a, None) for a in range(12) for b in range(12)}
    slots = spark.createDataFrame([("HUB", n % 3) for n in range(36)], "via_airport string, slot int")
    assert fares._pairing_tasks(slots, slots, ["via_airport", "slot"]) == 3 * 12 * 12 // 20 + 1


def test_nearest_equal_all_pairs(spark):
    """With airports at the poles, on both sides of the date line and at one place."""
    draw = random.Random(5)
    places = [(f"R{n}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for n in range(60)]
    places += [("N1", 90.0, 0.0), ("N2", 90.0, 120.0), ("N3", 89.9, -60.0), ("S1", -90.0, 5.0), ("W", 10.0, 180.0), ("E", 10.0, -180.0), ("F", 10.001, -179.999)]
    places += [(f"C{n}", 50.0 + n / 1e4, 8.0) for n in range(8)]

    def distance(a, b):
        la, lo, lb, lp = map(math.radians, (*a[1:], *b[1:]))
        return 12742 * math.asin(math.sqrt(min(1, math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2)))

    want = {a[0]: [c for _, c in sorted((round(distance(a, b), 3), b[0]) for b in places if a != b)[:5]] for a in places}
    found = nearby.nearest_airports(spark.createDataFrame(places, "airport_code string, latitude double, longitude double")).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["airport_code"], []).append(r["nearby_code"])
    assert got == want


def test_few_airports(spark):
    make = lambda rows: nearby.nearest_airports(spark.createDataFrame(rows, "airport_code string, latitude double, longitude double")).collect()
    assert sorted(tuple(r)[:3] for r in make([("A", 0.0, 0.0), ("B", 0.0, 180.0)])) == [("A", 1, "B"), ("B", 1, "A")]
    assert make([]) == []


def test_overlaps_of_long_and_touching_periods(spark):
    day = lambda n: R.DAY - dt.timedelta(days=n)
    row = lambda code, before, fare: R.itinerary(segmentsAirlineCode=code, searchDate=day(before), totalFare=fare)
    rows = [row("AA||AA", 50, 10.0), row("AA", 30, 10.0), row("AA", 9, 12.0), row("BB", 40, 5.0), row("BB", 10, 6.0), row("BB", 9, 5.0), row("AA||BB", 45, 1.0), row("CC", 0, 1.0)]
    found = {tuple(r)[3:] for r in overlaps.fare_overlaps(R.itineraries(spark, rows)).collect()}
    assert found == {("AA", "BB", day(40), day(11), 10.0, 5.0), ("AA", "BB", day(10), day(10), 10.0, 6.0), ("AA", "BB", day(9), day(1), 12.0, 5.0)}


def test_hubs_equal_dense_solution(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 9, (12, 12)) * (rng.random((12, 12)) < 0.3)
    np.fill_diagonal(weights, 0)
    weights[:, 3] = 0  # nothing leads on from here
    weights[3, 0] = 50
    links = [(f"A{a}", f"A{b}", int(weights[b, a])) for a in range(12) for b in range(12) if weights[b, a]]
    there = sorted({int(c[1:]) for a, b, _ in links for c in (a, b)})
    part = weights[np.ix_(there, there)].astype(float)
    sums, n = part.sum(0), len(there)
    moves = np.where(sums > 0, part / np.where(sums > 0, sums, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    found = {r[0]: r[1] for r in hubs.hub_importance(spark.createDataFrame(links, "a string, b string, weight long")).collect()}
    assert max(abs(found[f"A{c}"] - w) for c, w in zip(there, want, strict=True)) < 1e-9
