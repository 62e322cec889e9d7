"""Traveller tables: profiles, persona preferences and flight history, drawn from a hash.

Every random choice is a hash draw of (seed, user id, flight number, field), so the rows do
not depend on partitioning, task order, reruns or the clock; ``as_of`` replaces "now".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.constants import (
    BUSINESS,
    BUSINESS_AIRCRAFT,
    BUSINESS_PREFERENCES,
    FARE_MULTIPLIER,
    GENDERS,
    HISTORY_AIRLINE,
    HISTORY_DURATION,
    HISTORY_LEG_SECONDS,
    HISTORY_ROUTE,
    OTHER_AIRCRAFT,
    OTHER_PREFERENCES,
    PERSONAS,
    SEED,
)
from fareflow.functions.draws import draw_between
from fareflow.functions.values import trimmed
from fareflow.schemas import PREFERENCE_FIELDS

AS_OF = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def _pick(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def is_business(user_type: str | Column = "user_type") -> Column:
    return F.coalesce(trimmed(user_type) == F.lit(BUSINESS), F.lit(False))


def generate_users(ids: DataFrame, seed: int = SEED) -> DataFrame:
    """A profile per distinct user_id: persona by (id - 1) mod 3, name 'User_' + persona +
    1..1000, age 25..50 for business travellers and 18..60 otherwise, gender, email."""
    uid = F.col("user_id")
    persona_index = ((uid - 1) % 3).cast("int")
    persona = _pick(PERSONAS, persona_index)
    name = F.concat(F.lit("User_"), persona, draw_between(seed, uid, "name", 1, 1000).cast("string"))
    age = F.when(
        persona_index == 0, draw_between(seed, uid, "age", 25, 50)
    ).otherwise(draw_between(seed, uid, "age", 18, 60))
    gender = _pick(GENDERS, draw_between(seed, uid, "gender", 0, 1))
    return (
        ids.select("user_id")
        .distinct()
        .select(
            "user_id",
            name.alias("name"),
            age.cast("int").alias("age"),
            gender.alias("gender"),
            F.concat(F.lower(name), F.lit("@example.com")).alias("email"),
            persona.alias("user_type"),
            name.alias("user_name"),
        )
    )


def derive_preferences(users: DataFrame) -> DataFrame:
    """The nine preference fields of each user, from the persona (trimmed user_type)."""
    business = is_business()
    return users.select(
        "user_id",
        *[
            F.when(business, F.lit(b)).otherwise(F.lit(o)).alias(f)
            for f, b, o in zip(PREFERENCE_FIELDS, BUSINESS_PREFERENCES, OTHER_PREFERENCES)
        ],
    )


def _flight_columns(seed: int, as_of: dt.datetime) -> list[Column]:
    uid, no = F.col("user_id"), F.col("flight_no")
    key = F.concat(uid.cast("string"), F.lit("/"), no.cast("string"))
    business = F.col("_business")
    depart = int(as_of.timestamp())
    base = (F.lit(200.0) + draw_between(seed, key, "fare", 0, 80_000) / F.lit(100.0)).cast("double")
    return [
        uid,
        no.cast("int").alias("flight_no"),
        F.date_sub(F.lit(as_of.date()), draw_between(seed, key, "days_ago", 1, 365)).alias("flight_date"),
        F.lit(HISTORY_ROUTE[0]).alias("starting_airport"),
        F.lit(HISTORY_ROUTE[1]).alias("destination_airport"),
        F.lit(HISTORY_DURATION).alias("travel_duration"),
        (business | (draw_between(seed, key, "non_stop", 0, 1) == 1)).alias("is_non_stop"),
        base.alias("base_fare"),
        (base * F.lit(FARE_MULTIPLIER)).alias("total_fare"),
        F.lit(depart).cast("long").alias("segments_departure_time_epoch"),
        F.lit(depart + HISTORY_LEG_SECONDS).cast("long").alias("segments_arrival_time_epoch"),
        F.lit(HISTORY_AIRLINE).alias("segments_airline_name"),
        F.when(business, F.lit(BUSINESS_AIRCRAFT)).otherwise(F.lit(OTHER_AIRCRAFT)).alias(
            "segments_aircraft_description"
        ),
        F.lit(HISTORY_LEG_SECONDS).cast("int").alias("segments_duration_in_seconds"),
        draw_between(seed, key, "distance", 500, 1500).alias("segments_distance"),
    ]


def generate_flight_history(
    users: DataFrame, as_of: dt.datetime = AS_OF, seed: int = SEED, last_only: bool = False
) -> DataFrame:
    """5 to 15 past flights per user (flight_no 1..n), or only the last one (flight_no n).

    The count n is a draw per user; rows are generated in place by exploding 1..n, so the
    work is spread like the users are and no user's flights meet in one task.
    """
    per_user = users.select(
        "user_id",
        is_business().alias("_business"),
        draw_between(seed, F.col("user_id"), "flights", 5, 15).alias("_n"),
    )
    if last_only:
        numbered = per_user.withColumn("flight_no", F.col("_n"))
    else:
        numbered = per_user.withColumn("flight_no", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return numbered.select(*_flight_columns(seed, as_of))


def preferences_for_user(prefs: DataFrame, requested: str) -> DataFrame:
    """Every stored preference row of one user; the requested id is parsed as a decimal
    integer and used only as a typed literal value (text that is not one matches nobody)."""
    text = (requested or "").strip()
    body = text[1:] if text[:1] in "+-" else text
    user_id = int(text) if body.isdigit() and body.isascii() else None
    if user_id is not None and not (-(2**63) <= user_id < 2**63):
        user_id = None
    return prefs.where(F.col("user_id") == F.lit(user_id).cast("long"))
