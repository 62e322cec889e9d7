"""Feature jobs: training pairs, vocabularies, encodings and ranking candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import features
from fareflow.plans import inputs
from fareflow.schemas import PREFERENCE_FIELDS
from fareflow.operators.lineage import checkpoint

_TICKET_COLS = (
    "flight_date, starting_airport, destination_airport, travel_duration, is_non_stop, total_fare, "
    "segments_departure_time_epoch, segments_arrival_time_epoch, segments_aircraft_description, segments_distance"
)
_USER_COLS = ", ".join(PREFERENCE_FIELDS)

TRAINING_PAIRS_SQL = f"""
SELECT p.user_id, {", ".join("p." + f for f in PREFERENCE_FIELDS)},
  {", ".join("r." + c.strip() for c in _TICKET_COLS.split(","))}
FROM user_preference p JOIN user_flight_records r ON p.user_id = r.user_id
"""

STRINGIFY_FEATURES_SQL = """
SELECT user_id, coalesce(strftime(flight_date, '%Y-%m-%d'), 'None') AS flight_date,
  coalesce(starting_airport, 'None') AS starting_airport,
  coalesce(destination_airport, 'None') AS destination_airport,
  coalesce(travel_duration, 'None') AS travel_duration,
  CASE WHEN is_non_stop THEN 'True' WHEN NOT is_non_stop THEN 'False' ELSE 'None' END AS is_non_stop,
  total_fare, segments_departure_time_epoch, segments_arrival_time_epoch,
  coalesce(segments_aircraft_description, 'None') AS segments_aircraft_description, segments_distance
FROM user_flight_records
"""


def _category_sql(tower: str, fields: list[tuple[str, str]], source: str, keys: str = "") -> str:
    parts = []
    for pos, (name, kind) in enumerate(fields):
        if kind == "date":
            value, num = f"coalesce(strftime({name}, '%Y-%m-%d'), 'None')", "NULL::DOUBLE"
        elif kind == "bool":
            value = f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' ELSE 'None' END"
            num = "NULL::DOUBLE"
        elif kind == "num":
            value, num = f"coalesce(CAST({name} AS VARCHAR), 'None')", f"CAST({name} AS DOUBLE)"
        else:
            value, num = f"coalesce({name}, 'None')", "NULL::DOUBLE"
        parts.append(
            f"SELECT {keys}'{tower}' AS tower, '{name}' AS field, {pos} AS pos, {value} AS value, {num} AS num "
            f"FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


USER_FIELD_KINDS = [(f, "text") for f in PREFERENCE_FIELDS]
TICKET_FIELD_KINDS = [
    ("flight_date", "date"), ("starting_airport", "text"), ("destination_airport", "text"),
    ("travel_duration", "text"), ("is_non_stop", "bool"), ("total_fare", "num"),
    ("segments_departure_time_epoch", "num"), ("segments_arrival_time_epoch", "num"),
    ("segments_aircraft_description", "text"), ("segments_distance", "num"),
]

VOCABULARY_SQL = f"""
WITH u AS (SELECT * FROM user_preference WHERE user_id IN (SELECT user_id FROM user_flight_records)),
t AS (SELECT * FROM user_flight_records WHERE user_id IN (SELECT user_id FROM user_preference)),
cats AS (SELECT DISTINCT * FROM (
{_category_sql("user", USER_FIELD_KINDS, "u")}
UNION ALL
{_category_sql("ticket", TICKET_FIELD_KINDS, "t")}))
SELECT tower, field, value,
  (row_number() OVER (PARTITION BY tower ORDER BY pos, value = 'None', num NULLS LAST, value) - 1)::INTEGER AS idx
FROM cats
"""

FEATURE_VOCABULARY_SQL = VOCABULARY_SQL

# DuckDB: one row per candidate ticket of each distinct request, cast to flown-ticket types.
_INT_TEXT = "regexp_full_match(trim({x}), '[+-]?[0-9]+')"
CANDIDATES_SQL = f"""
SELECT request_id, user_id, pos::INTEGER AS pos,
  CASE WHEN regexp_full_match(t.departureDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(t.departureDate AS DATE) END AS flight_date,
  t.startAirport AS starting_airport, t.destAirport AS destination_airport, t.travelDuration AS travel_duration,
  CASE t.notStop WHEN 1 THEN true WHEN 0 THEN false END AS is_non_stop, t.totalFare AS total_fare,
  CASE WHEN {_INT_TEXT.format(x="t.segmentDepartureTime")} THEN TRY_CAST(t.segmentDepartureTime AS BIGINT) END
    AS segments_departure_time_epoch,
  CASE WHEN {_INT_TEXT.format(x="t.segmentArrivalTime")} THEN TRY_CAST(t.segmentArrivalTime AS BIGINT) END
    AS segments_arrival_time_epoch,
  t.segmentAircraftType AS segments_aircraft_description,
  CASE WHEN {_INT_TEXT.format(x="t.segmentDistance")} THEN TRY_CAST(t.segmentDistance AS INTEGER) END
    AS segments_distance,
  t.offerId AS offerId
FROM (SELECT request_id, user_id, unnest(range(len(candidate_tickets))) AS pos, unnest(candidate_tickets) AS t
      FROM (SELECT * FROM ranking_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1))
"""

RANKING_CANDIDATES_SQL = CANDIDATES_SQL

# DuckDB: each user's least preference row (fields in order, NULL first).
LEAST_PREFERENCES_SQL = f"""
SELECT * FROM user_preference QUALIFY row_number() OVER (
  PARTITION BY user_id ORDER BY {", ".join(f + " NULLS FIRST" for f in PREFERENCE_FIELDS)}) = 1
"""

CANDIDATE_PREFERENCE_PAIRS_SQL = f"""
SELECT c.request_id, c.pos, c.user_id, {", ".join("l." + f for f in PREFERENCE_FIELDS)}
FROM ({CANDIDATES_SQL}) c LEFT JOIN ({LEAST_PREFERENCES_SQL}) l ON c.user_id = l.user_id
"""


def _slots_sql(tower: str, kinds, source: str, keys: list[str]) -> str:
    """DuckDB: per row of ``source`` the ascending idx list of its categories in vocab."""
    k = ", ".join(keys)
    cats = _category_sql(tower, kinds, f"({source}) src", keys=k + ", ")
    return f"""
SELECT {k}, coalesce(list(v.idx ORDER BY v.idx) FILTER (WHERE v.idx IS NOT NULL), []) AS slots
FROM ({cats}) c LEFT JOIN vocab v ON c.tower = v.tower AND c.field = v.field AND c.value = v.value
GROUP BY {k}
"""


ENCODE_CANDIDATES_SQL = f"""
WITH vocab AS ({VOCABULARY_SQL}),
cand AS ({CANDIDATES_SQL}),
t AS ({_slots_sql("ticket", TICKET_FIELD_KINDS, "SELECT * FROM cand", ["request_id", "pos"])}),
u AS ({_slots_sql("user", USER_FIELD_KINDS, LEAST_PREFERENCES_SQL, ["user_id"])})
SELECT cand.request_id, cand.pos, u.slots AS user_slots, t.slots AS ticket_slots
FROM cand JOIN t ON cand.request_id = t.request_id AND cand.pos = t.pos
LEFT JOIN u ON cand.user_id = u.user_id
"""

ENCODE_TRAINING_PAIRS_SQL = f"""
WITH vocab AS ({VOCABULARY_SQL}),
p AS (SELECT row_number() OVER () AS rid, * FROM user_preference),
r AS (SELECT row_number() OVER () AS rid, * FROM user_flight_records),
pu AS ({_slots_sql("user", USER_FIELD_KINDS, "SELECT * FROM p", ["rid"])}),
rt AS ({_slots_sql("ticket", TICKET_FIELD_KINDS, "SELECT * FROM r", ["rid"])})
SELECT p.user_id, pu.slots AS user_slots, rt.slots AS ticket_slots
FROM p JOIN pu ON p.rid = pu.rid JOIN r ON p.user_id = r.user_id JOIN rt ON r.rid = rt.rid
"""

REQUEST_VOCABULARY_SQL = f"""
WITH cand AS ({CANDIDATES_SQL}),
req AS (SELECT DISTINCT c.request_id, l.* FROM cand c JOIN ({LEAST_PREFERENCES_SQL}) l ON c.user_id = l.user_id),
cats AS (SELECT DISTINCT * FROM (
{_category_sql("ticket", TICKET_FIELD_KINDS, "cand", keys="request_id, ")}
UNION ALL
{_category_sql("user", USER_FIELD_KINDS, "req", keys="request_id, ")}))
SELECT request_id, tower, field, value,
  (row_number() OVER (PARTITION BY request_id, tower ORDER BY pos, value = 'None', num NULLS LAST, value) - 1)::INTEGER
    AS idx
FROM cats
"""


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_pairs(inputs.user_preference(spark, data_dir), inputs.user_flight_records(spark, data_dir))


def stringify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stringify_features(inputs.user_flight_records(spark, data_dir))


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training vocabulary, checkpointed: later lookups read it, not its lineage."""
    prefs, records = inputs.user_preference(spark, data_dir), inputs.user_flight_records(spark, data_dir)
    return checkpoint(features.training_vocabulary(prefs, records))


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_vocabulary(spark, data_dir)


def encode_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    prefs, records = inputs.user_preference(spark, data_dir), inputs.user_flight_records(spark, data_dir)
    return features.encode_training_pairs(prefs, records, training_vocabulary(spark, data_dir))


def ranking_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.candidate_tickets(inputs.ranking_requests(spark, data_dir))


def candidate_preference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = features.candidate_tickets(inputs.ranking_requests(spark, data_dir))
    return features.candidate_preference_pairs(candidates, inputs.user_preference(spark, data_dir))


def encode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = features.candidate_tickets(inputs.ranking_requests(spark, data_dir))
    return features.encode_candidates(candidates, inputs.user_preference(spark, data_dir), training_vocabulary(spark, data_dir))


def request_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = features.candidate_tickets(inputs.ranking_requests(spark, data_dir))
    return features.request_vocabulary(candidates, inputs.user_preference(spark, data_dir))


__all__ = ["F", "_USER_COLS"]
