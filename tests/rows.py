"""Builders of small input tables for tests (all values invented)."""

from __future__ import annotations

import datetime as dt

from fareflow.schemas import ITINERARY_LANDING, LOCATION_RESPONSE, RANKING_REQUEST, USER_FLIGHT_RECORDS, USER_PREFERENCE

DAY = dt.date(2025, 5, 1)
LANDED = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def itinerary(**values) -> dict:
    row = {f.name: None for f in ITINERARY_LANDING.fields}
    row.update(
        legId="a" * 32, searchDate=DAY - dt.timedelta(days=3), flightDate=DAY, startingAirport="BOS",
        destinationAirport="ATL", travelDuration="PT2H0M", isNonStop="True", totalFare=100.0,
        segmentsDepartureAirportCode="BOS", segmentsArrivalAirportCode="ATL", segmentsAirlineCode="DL",
        segmentsAirlineName="Delta", segmentsEquipmentDescription="Airbus A321", ingested_at=LANDED,
    )
    row.update(values)
    return row


def itineraries(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in ITINERARY_LANDING.fields) for r in rows], ITINERARY_LANDING)


def preferences(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, USER_PREFERENCE)


def flights(spark, rows: list[dict]):
    base = {f.name: None for f in USER_FLIGHT_RECORDS.fields}
    out = []
    for r in rows:
        row = dict(base)
        row.update(r)
        out.append(tuple(row[f.name] for f in USER_FLIGHT_RECORDS.fields))
    return spark.createDataFrame(out, USER_FLIGHT_RECORDS)


def ticket(**values) -> dict:
    t = {
        "departureDate": "2025-06-01", "startAirport": "BOS", "destAirport": "ATL", "travelDuration": "PT2H0M",
        "notStop": 1, "totalFare": 120.0, "segmentDepartureTime": "1748770000", "segmentArrivalTime": "1748777200",
        "segmentAircraftType": "Airbus A321", "segmentDistance": "950", "offerId": "o1",
    }
    t.update(values)
    return t


def requests(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, RANKING_REQUEST)


def responses(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, LOCATION_RESPONSE)
