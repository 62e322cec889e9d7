"""Vocabulary, encoding, scoring, ranking and training of the two-tower model."""

import datetime as dt
import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.constants import BUSINESS_PREFERENCES, OTHER_PREFERENCES
from fareflow.operators import features
from fareflow.operators.lineage import checkpoint
from tests import rows as R


def formula(tower, idx, hidden=64):
    out = []
    for h in range(hidden):
        d = int(hashlib.md5(f"42:{idx}:{tower}:{h}".encode()).hexdigest()[:8], 16)
        out.append((d % 2001 - 1000) / 10000)
    return np.array(out)


def _history(spark):
    base = dict(flight_date=dt.date(2025, 1, 1), starting_airport="ATL", destination_airport="BOS",
                travel_duration="PT2H29M", is_non_stop=True, segments_departure_time_epoch=1756684800,
                segments_arrival_time_epoch=1756692000, segments_aircraft_description="Airbus A321",
                segments_distance=900)
    return R.flights(spark, [dict(base, user_id=1, total_fare=100.0), dict(base, user_id=1, total_fare=9.5),
                             dict(base, user_id=2, total_fare=100.0, is_non_stop=False)])


def _prefs(spark):
    return R.preferences(spark, [(1, *BUSINESS_PREFERENCES), (2, *OTHER_PREFERENCES), (3, *OTHER_PREFERENCES)])


def test_vocabulary_orders_numbers_numerically(spark):
    vocab = features.training_vocabulary(_prefs(spark), _history(spark))
    fares = {r["value"]: r["idx"] for r in vocab.where("field = 'total_fare'").collect()}
    assert fares["9.5"] < fares["100.0"]
    user = vocab.where("tower = 'user'").orderBy("idx").collect()
    assert [r["idx"] for r in user] == list(range(len(user)))
    # Two personas: every preference field has two values except airport_preference.
    assert len(user) == 17
    ticket = vocab.where("tower = 'ticket'").collect()
    assert sorted(r["idx"] for r in ticket) == list(range(len(ticket)))


def test_vocabulary_keeps_the_most_frequent_categories(spark):
    users, tickets = _prefs(spark), _history(spark)
    values = lambda most, field: [r["value"] for r in features.training_vocabulary(users, tickets, most).where(F.col("field") == field).orderBy("idx").collect()]
    assert values(1, "total_fare") == ["100.0"]
    assert values(2, "total_fare") == ["9.5", "100.0"]
    # Each persona has one row that pairs with a flight, so the lesser text wins.
    assert values(1, "price_sensitivity") == [min(values(2, "price_sensitivity"), key=str.encode)]
    one = features.training_vocabulary(users, tickets, 1)
    assert sorted(r["idx"] for r in one.where("tower = 'ticket'").collect()) == list(range(10))


def test_dense_encoding_is_padded_to_its_width(spark):
    prefs = _prefs(spark)
    vocab = features.training_vocabulary(prefs, _history(spark))
    slots = {r["user_id"]: r["s"] for r in features.encode(prefs, "user", vocab, "s").collect()}
    for width in (None, 17, 20):
        for r in features.one_hot_encode(prefs, "user", vocab, "x", width).collect():
            assert r["x"] == [int(n in slots[r["user_id"]]) for n in range(width or 17)]
    with pytest.raises(ValueError, match="17 categories"):
        features.one_hot_encode(prefs, "user", vocab, "x", 16)
    assert features.one_hot_encode(prefs, "user", vocab.where("false"), "x").first()["x"] == []


def test_unseen_categories_get_no_slot(spark):
    vocab = features.training_vocabulary(_prefs(spark), _history(spark))
    flown = dict(departureDate="2025-01-01", startAirport="ATL", destAirport="BOS", travelDuration="PT2H29M",
                 notStop=1, totalFare=100.0, segmentDepartureTime="1756684800", segmentArrivalTime="1756692000",
                 segmentAircraftType="Airbus A321", segmentDistance="900")
    cands = features.candidate_tickets(R.requests(spark, [
        (10, 1, dt.datetime(2025, 1, 1), [R.ticket(**flown), R.ticket(**dict(flown, totalFare=55.5))]),
        (11, 99, dt.datetime(2025, 1, 1), [R.ticket(**flown)])]))
    enc = {(r["request_id"], r["pos"]): r for r in features.encode_candidates(cands, _prefs(spark), vocab).collect()}
    assert len(enc[(10, 0)]["ticket_slots"]) == 10 and len(enc[(10, 1)]["ticket_slots"]) == 9
    assert len(enc[(10, 0)]["user_slots"]) == 9 and enc[(11, 0)]["user_slots"] is None


def _requests(spark):
    tickets = [R.ticket(totalFare=100.0, offerId="a"), R.ticket(totalFare=9.5, notStop=0, offerId="b"),
               R.ticket(totalFare=100.0, offerId="c")]
    t = dt.datetime(2025, 1, 1)
    return R.requests(spark, [(1, 1, t, tickets), (2, 2, t, tickets), (3, 99, t, tickets), (4, None, t, tickets),
                              (5, 1, t, []), (1, 1, t, tickets)])


def test_request_vocabulary_keeps_no_table_of_distinct_categories(spark):
    vocab = features.request_vocabulary(features.candidate_tickets(_requests(spark)), _prefs(spark))
    fares = vocab.where("request_id = 1 AND field = 'total_fare'").orderBy("idx").collect()
    assert [r["value"] for r in fares] == ["9.5", "100.0"] and fares[1]["idx"] == fares[0]["idx"] + 1
    plan = vocab._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "value#" in line]


def _encoded(spark):
    prefs, history = _prefs(spark), _history(spark)
    vocab = features.training_vocabulary(prefs, history)
    pairs = features.encode_training_pairs(prefs, history, vocab).withColumn("pair_id", F.monotonically_increasing_id())
    # Fix the ids once: a recomputed plan may number the pairs differently.
    return checkpoint(pairs), vocab


def _loss(state_rows, pairs):
    w = {(r["tower"], r["idx"]): np.array(r["w"]) for r in state_rows}
    total = 0.0
    for p in pairs:
        u = w[("user", -1)] + sum(w[("user", i)] for i in p["user_slots"])
        v = w[("ticket", -1)] + sum(w[("ticket", i)] for i in p["ticket_slots"])
        total += u @ v / (max(np.linalg.norm(u), 1e-6) * max(np.linalg.norm(v), 1e-6))
    return 1 - total / len(pairs)


def _sequential_adam(state_rows, schedule, epochs, lr, eps=1e-6):
    """Plain sequential mini-batch Adam over the given schedule, lazy on the rows a batch
    uses (a brute-force statement of the one-task case)."""
    w = {(r["tower"], r["idx"]): np.array(r["w"], dtype=float) for r in state_rows}
    m = {k: np.zeros_like(x) for k, x in w.items()}
    v = {k: np.zeros_like(x) for k, x in w.items()}
    step = 0
    for e in range(epochs):
        batches = {}
        for r in schedule:
            if r["epoch"] == e:
                batches.setdefault(r["batch_id"], []).append(r)
        for b in sorted(batches):
            grads = {}
            rows = batches[b]
            for p in rows:
                us = [("user", -1)] + [("user", i) for i in p["user_slots"]]
                ts = [("ticket", -1)] + [("ticket", i) for i in p["ticket_slots"]]
                u, t = sum(w[k] for k in us), sum(w[k] for k in ts)
                nu, nt = np.linalg.norm(u), np.linalg.norm(t)
                d = max(nu, eps) * max(nt, eps)
                s = u @ t / d
                du = t / d - (s / nu**2 * u if nu > eps else 0)
                dt_ = u / d - (s / nt**2 * t if nt > eps else 0)
                for k in us:
                    grads[k] = grads.get(k, 0) - du / len(rows)
                for k in ts:
                    grads[k] = grads.get(k, 0) - dt_ / len(rows)
            step += 1
            for k, g in grads.items():
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.999 * v[k] + 0.001 * g * g
                w[k] = w[k] - lr * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return w


def test_rows_that_lack_a_value_are_looked_up_in_many_tasks(spark):
    base = dict(_history(spark).first().asDict(), segments_departure_time_epoch=None)
    history = R.flights(spark, [dict(base, user_id=1, total_fare=float(n)) for n in range(40)])
    vocab = checkpoint(features.training_vocabulary(_prefs(spark), history))
    field = "segments_departure_time_epoch"
    want = vocab.where(F.col("field") == field).first()["idx"]
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        found, (slot,) = features.lookup_fields(history, "ticket", vocab, "idx", "s", max_rows=0, only=[field])
        rows = found.select(slot, F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r[slot] for r in rows] == [want] * 40 and len({r["task"] for r in rows}) > 4
