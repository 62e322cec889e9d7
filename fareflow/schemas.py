"""Declared schemas of the landed inputs and of the warehouse tables.

Readers always pass one of these; no job infers a type from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, TS, B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
    T.BooleanType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Per-leg text columns: one item per leg, joined by the two characters "||".
LEG_COLUMNS = [
    "segmentsDepartureTimeRaw",
    "segmentsArrivalTimeRaw",
    "segmentsDepartureAirportCode",
    "segmentsArrivalAirportCode",
    "segmentsAirlineCode",
    "segmentsAirlineName",
    "segmentsEquipmentDescription",
    "segmentsDistance",
]

# Raw itineraries as landed by the flight-search scraper.
ITINERARY_LANDING = _struct(
    ("legId", S),
    ("searchDate", DT),
    ("flightDate", DT),
    ("startingAirport", S),
    ("destinationAirport", S),
    ("fareBasisCode", S),
    ("travelDuration", S),
    ("elapsedDays", I),
    ("isBasicEconomy", B),
    ("isRefundable", B),
    ("isNonStop", S),
    ("baseFare", D),
    ("totalFare", D),
    ("seatsRemaining", I),
    ("totalTravelDistance", I),
    ("segmentsDepartureTimeEpochSeconds", S),
    ("segmentsDepartureTimeRaw", S),
    ("segmentsArrivalTimeEpochSeconds", S),
    ("segmentsArrivalTimeRaw", S),
    ("segmentsArrivalAirportCode", S),
    ("segmentsDepartureAirportCode", S),
    ("segmentsAirlineName", S),
    ("segmentsAirlineCode", S),
    ("segmentsEquipmentDescription", S),
    ("segmentsDurationInSeconds", S),
    ("segmentsDistance", S),
    ("segmentsCabinCode", S),
    ("ingested_at", TS),
)

# The fifteen typed columns the itinerary jobs need, in the order a scan returns them.
ITINERARY_SCAN = _struct(
    ("startingAirport", S),
    ("destinationAirport", S),
    ("flightDate", DT),
    ("travelDuration", S),
    ("isNonStop", B),
    ("totalFare", D),
    ("totalTravelDistance", I),
    *[(c, S) for c in LEG_COLUMNS],
)

# Flight fact table (one row per distinct projected itinerary).
FLIGHT_INFO = _struct(
    ("start_airport", S),
    ("dest_airport", S),
    ("travel_duration", S),
    ("departure_date", DT),
    ("total_fare", D),
    ("total_distance", I),
    ("is_not_stop", I),
    ("arrival_date", S),
    ("segment_departure_time", S),
    ("segment_arrival_time", S),
    ("segment_departure_airport", S),
    ("segment_arrival_airport", S),
    ("segment_aircraft_type", S),
    ("segment_distance", S),
)
FLIGHT_INFO_COLUMNS = FLIGHT_INFO.fieldNames()

# Fare calendar table: cheapest observed fare per route and day, price as text.
FARE_CALENDAR = _struct(("start_airport", S), ("dest_airport", S), ("price", S), ("date", DT))

# One lookup call to the location service, as returned.
LOCATION_MATCH = _struct(
    ("type", S),
    ("subType", S),
    ("name", S),
    ("iataCode", S),
    ("address", _struct(("cityName", S), ("countryCode", S))),
    ("geoCode", _struct(("latitude", D), ("longitude", D))),
)
LOCATION_RESPONSE = _struct(
    ("response_id", L),
    ("keyword", S),
    ("sub_type", S),
    ("status", I),
    ("fetched_at", TS),
    ("data", T.ArrayType(LOCATION_MATCH, True)),
)

CITY_INFO = _struct(
    ("city_id", L), ("city_name", S), ("city_code", S), ("latitude", D), ("longitude", D)
)
AIRPORT_INFO = _struct(
    ("airport_code", S),
    ("airport_name", S),
    ("city_id", L),
    ("latitude", D),
    ("longitude", D),
)
AIRLINE_INFO = _struct(("airline_name", S), ("country", S), ("alliance_id", I))
AIRCRAFT_TYPE_INFO = _struct(("aircraft_type_name", S), ("manufacturer", S))
ALLIANCE_INFO = _struct(("alliance_id", I), ("alliance_name", S))

USER_INFO = _struct(
    ("user_id", L),
    ("name", S),
    ("age", I),
    ("gender", S),
    ("email", S),
    ("user_type", S),
    ("user_name", S),
    ("created_at", TS),
)

# Preference fields in the order the user tower encodes them.
PREFERENCE_FIELDS = [
    "price_sensitivity",
    "preferred_airlines",
    "stopover_preference",
    "travel_class",
    "flight_time_preference",
    "airport_preference",
    "aircraft_type_preference",
    "flight_duration_preference",
    "travel_distance_preference",
]
USER_PREFERENCE = _struct(("user_id", L), *[(f, S) for f in PREFERENCE_FIELDS])

USER_FLIGHT_RECORDS = _struct(
    ("user_id", L),
    ("flight_date", DT),
    ("starting_airport", S),
    ("destination_airport", S),
    ("travel_duration", S),
    ("is_non_stop", B),
    ("base_fare", D),
    ("total_fare", D),
    ("segments_departure_time_epoch", L),
    ("segments_arrival_time_epoch", L),
    ("segments_airline_name", S),
    ("segments_aircraft_description", S),
    ("segments_duration_in_seconds", I),
    ("segments_distance", I),
)

# Ticket fields in the order the ticket tower encodes them, with their types.
TICKET_FIELDS = [
    ("flight_date", DT),
    ("starting_airport", S),
    ("destination_airport", S),
    ("travel_duration", S),
    ("is_non_stop", B),
    ("total_fare", D),
    ("segments_departure_time_epoch", L),
    ("segments_arrival_time_epoch", L),
    ("segments_aircraft_description", S),
    ("segments_distance", I),
]
TICKET_FIELD_NAMES = [n for n, _ in TICKET_FIELDS]

# Candidate ticket fields of a ranking request, by position equal to TICKET_FIELDS.
CANDIDATE_FIELDS = [
    "departureDate",
    "startAirport",
    "destAirport",
    "travelDuration",
    "notStop",
    "totalFare",
    "segmentDepartureTime",
    "segmentArrivalTime",
    "segmentAircraftType",
    "segmentDistance",
]
CANDIDATE_TICKET = _struct(
    ("departureDate", S),
    ("startAirport", S),
    ("destAirport", S),
    ("travelDuration", S),
    ("notStop", I),
    ("totalFare", D),
    ("segmentDepartureTime", S),
    ("segmentArrivalTime", S),
    ("segmentAircraftType", S),
    ("segmentDistance", S),
    ("offerId", S),
)
RANKING_REQUEST = _struct(
    ("request_id", L),
    ("user_id", L),
    ("received_at", TS),
    ("candidate_tickets", T.ArrayType(CANDIDATE_TICKET, True)),
)

TICKET_OUTCOME = _struct(("outcome_id", L), ("request_id", L), ("offer_id", S), ("action", S), ("acted_at", TS))

# Model tables: one weight row per (tower, idx), idx -1 the bias; vocabulary rows.
MODEL_WEIGHTS = _struct(("tower", S), ("idx", I), ("weights", T.ArrayType(D, True)))
VOCABULARY = _struct(("tower", S), ("field", S), ("value", S), ("idx", I))
