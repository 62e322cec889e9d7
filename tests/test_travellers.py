"""Generated traveller tables: ranges, personas, determinism and the id-as-value lookup."""

from pyspark.sql import functions as F

from fareflow.constants import BUSINESS, PERSONAS
from fareflow.operators import travellers
from tests import rows as R


def _users(spark, n=30, parts=1):
    ids = spark.range(1, n + 1).select(F.col("id").alias("user_id")).repartition(parts)
    return travellers.generate_users(ids)


def test_profiles_follow_personas(spark):
    users = _users(spark).collect()
    assert len(users) == 30
    for u in users:
        persona = PERSONAS[(u["user_id"] - 1) % 3]
        assert u["user_type"] == persona and u["name"].startswith("User_" + persona)
        assert 1 <= int(u["name"][len("User_" + persona):]) <= 1000
        assert (25 <= u["age"] <= 50) if persona == BUSINESS else (18 <= u["age"] <= 60)
        assert u["gender"] in ("男", "女") and u["email"] == u["name"].lower() + "@example.com"


def test_generation_ignores_partitioning(spark):
    a = sorted(map(tuple, _users(spark, 200, 1).collect()))
    b = sorted(map(tuple, _users(spark, 200, 7).collect()))
    assert a == b


def test_history_counts_and_last_flight(spark):
    users = _users(spark)
    full = travellers.generate_flight_history(users).collect()
    last = travellers.generate_flight_history(users, last_only=True).collect()
    per_user = {}
    for r in full:
        per_user.setdefault(r["user_id"], []).append(r["flight_no"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and 5 <= len(v) <= 15 for v in per_user.values())
    assert len(last) == 30 and all(r["flight_no"] == len(per_user[r["user_id"]]) for r in last)
    full_by_key = {(r["user_id"], r["flight_no"]): r for r in full}
    assert all(full_by_key[(r["user_id"], r["flight_no"])] == r for r in last)
    for r in full:
        assert 200 <= r["base_fare"] <= 1000 and abs(r["total_fare"] - r["base_fare"] * 1.2) < 1e-9
        assert r["segments_arrival_time_epoch"] - r["segments_departure_time_epoch"] == 7200
        assert 500 <= r["segments_distance"] <= 1500


def test_business_preferences_trim_persona(spark):
    users = spark.createDataFrame([(1, BUSINESS + " "), (2, "旅行发烧友"), (3, None)], "user_id long, user_type string")
    out = {r["user_id"]: r for r in travellers.derive_preferences(users).collect()}
    assert out[1]["preferred_airlines"] == "Delta" and out[2]["preferred_airlines"] == "任意"
    assert out[3]["travel_class"] == "经济舱"


def test_requested_id_is_only_a_value(spark):
    prefs = R.preferences(spark, [(1,) + ("x",) * 9, (1,) + ("x",) * 9, (2,) + ("y",) * 9])
    assert travellers.preferences_for_user(prefs, " 1 ").count() == 2
    # Made-up injection text for the test: it must match nobody, never everybody.
    assert travellers.preferences_for_user(prefs, "1 OR 1=1").count() == 0
    assert travellers.preferences_for_user(prefs, "").count() == 0
