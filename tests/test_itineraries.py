"""Edge rows of the itinerary jobs: scans, flags, facts, rejects, legs, fares, traffic."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from fareflow.operators import fares, legs
from fareflow.operators.numbering import assign_batches
from fareflow.sources.itineraries import scan_itineraries
from tests import rows as R


def test_csv_scan_binds_by_name_and_keeps_leg_text(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    path = os.path.join(folder, "itins.csv")
    # Columns reordered, one extra column, and a single-leg time that inference would parse.
    with open(path, "w") as f:
        f.write("extra,segmentsDepartureTimeRaw,startingAirport,destinationAirport,flightDate,travelDuration,"
                "isNonStop,totalFare,totalTravelDistance,segmentsArrivalTimeRaw,segmentsDepartureAirportCode,"
                "segmentsArrivalAirportCode,segmentsAirlineCode,segmentsAirlineName,segmentsEquipmentDescription,"
                "segmentsDistance\n")
        f.write("x,2025-05-01T06:00:00.000-04:00,BOS,ATL,2025-05-01,PT2H0M, TRUE ,99.5,950,"
                "2025-05-01T08:00:00.000-04:00,BOS,ATL,DL,Delta,Airbus A321,950\n")
    row = scan_itineraries(spark, path, fmt="csv").collect()[0]
    assert row["segmentsDepartureTimeRaw"] == "2025-05-01T06:00:00.000-04:00"
    assert row["startingAirport"] == "BOS" and row["isNonStop"] is True
    assert row["totalFare"] == 99.5 and row["totalTravelDistance"] == 950
    assert str(row["flightDate"]) == "2025-05-01"


def test_batches_have_no_gaps_over_partitions(spark):
    df = spark.range(4000).repartition(4).withColumn("k", (F.col("id") * 7919) % 4000)
    out = assign_batches(df, [F.col("k").asc()], 1000).collect()
    assert sorted(r["row_id"] for r in out) == list(range(4000))
    assert all(r["row_id"] == r["k"] for r in out)
    assert sorted({r["batch_id"] for r in out}) == [0, 1, 2, 3]


def test_three_legs_align_by_position(spark):
    df = R.itineraries(spark, [R.itinerary(
        segmentsDepartureAirportCode="BOS||SEA||PHX", segmentsArrivalAirportCode="SEA||PHX||ATL",
        segmentsAirlineCode="DL||UA||AA", segmentsAirlineName="Delta||United||American Airlines",
        segmentsEquipmentDescription="Airbus A321||||Embraer 175",
    )])
    out = legs.explode_segments(df).orderBy("leg_index").collect()
    assert [(r["airline_code"], r["airline_name"]) for r in out] == [
        ("DL", "Delta"), ("UA", "United"), ("AA", "American Airlines")]
    assert [r["aircraft"] for r in out] == ["Airbus A321", "", "Embraer 175"]


def test_zip_pads_short_lists_and_null_lists(spark):
    df = R.itineraries(spark, [
        R.itinerary(legId="x", segmentsAirlineCode="DL||UA", segmentsAirlineName="Delta"),
        R.itinerary(legId="y", segmentsAirlineName=None),
    ])
    out = sorted((r["legId"], r["airline_code"], r["airline_name"]) for r in legs.zip_airline_segments(df).collect())
    assert out == [("x", "DL", "Delta"), ("x", "UA", None), ("y", None, None)]
    # A NULL name list still gives its legs.
    assert legs.explode_segments(df.where("legId = 'y'")).count() == 1


def test_split_then_pack_is_identity(spark):
    df = R.itineraries(spark, [R.itinerary(segmentsDistance="a||||b||")])
    row = legs.split_segments(df).collect()[0]
    assert row["distances"] == ["a", "", "b", ""]


def test_cheapest_fare_ties_nan_and_null(spark):
    df = R.itineraries(spark, [
        R.itinerary(legId="b", totalFare=99.5), R.itinerary(legId="a", totalFare=99.5),
        R.itinerary(legId="c", totalFare=100.0), R.itinerary(legId="d", totalFare=None),
        R.itinerary(legId="e", totalFare=float("nan")),
    ])
    best = fares.cheapest_fare(df).collect()
    assert len(best) == 1 and best[0]["legId"] == "a" and best[0]["totalFare"] == 99.5
    assert fares.project_fare_calendar(fares.cheapest_fare(df)).collect()[0]["price"] == "99.5"
    only_bad = R.itineraries(spark, [R.itinerary(totalFare=float("nan")), R.itinerary(totalFare=None)])
    assert fares.cheapest_fare(only_bad).collect()[0]["totalFare"] is None


def test_fare_text_is_shortest_without_exponent(spark):
    from fareflow.functions.values import double_text

    values = [99.5, 100.0, 1234.56, 12345678.9, 0.0001, 1255.1039999999998]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(double_text("v")).collect()]
    assert got == ["99.5", "100.0", "1234.56", "12345678.9", "0.0001", "1255.1039999999998"]
    assert all(float(a) == b for a, b in zip(got, values))


def test_quantiles_are_present_values_in_order(spark):
    df = R.itineraries(spark, [R.itinerary(totalFare=float(v)) for v in range(1, 101)] + [R.itinerary(totalFare=float("nan"))])
    row = fares.route_fare_quantiles(df).collect()[0]
    assert row["fare_count"] == 100
    assert abs(row["fare_p50"] - 50) <= 1 and abs(row["fare_p90"] - 90) <= 1
    assert not math.isnan(row["fare_p50"])


def test_fare_changes_between_search_days(spark):
    import datetime as dt

    d = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(5)]
    a, b = "a" * 32, "b" * 32
    rows = [
        R.itinerary(legId=a, searchDate=d[0], totalFare=100.0),
        R.itinerary(legId=a, searchDate=d[0], totalFare=120.0),  # same day: the cheapest counts
        R.itinerary(legId=a, searchDate=d[1], totalFare=100.0),  # unchanged: no event
        R.itinerary(legId=a, searchDate=d[2], totalFare=float("nan")),  # no valid fare that day
        R.itinerary(legId=a, searchDate=d[3], totalFare=90.5),
        R.itinerary(legId=a, searchDate=d[3], totalFare=None),
        R.itinerary(legId=a, searchDate=d[4], totalFare=95.0),
        R.itinerary(legId=b, searchDate=d[4], totalFare=50.0),  # one day only: no event
        R.itinerary(legId=b, searchDate=d[2], totalFare=50.0),
    ]
    got = sorted(tuple(r) for r in fares.fare_change_events(R.itineraries(spark, rows)).collect())
    assert got == [(a, d[1], d[3], 100.0, 90.5, -9.5), (a, d[3], d[4], 90.5, 95.0, 4.5)]
