"""Per-leg views of itineraries: split lists, aligned legs, and the distinct leg values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.legs import leg_list, leg_list_or_empty


def split_segments(itins: DataFrame) -> DataFrame:
    """legId with each leg column as an array of its items (NULL column, NULL array)."""
    return itins.select(
        "legId",
        leg_list("segmentsDepartureAirportCode").alias("departure_airports"),
        leg_list("segmentsArrivalAirportCode").alias("arrival_airports"),
        leg_list("segmentsAirlineCode").alias("airline_codes"),
        leg_list("segmentsAirlineName").alias("airline_names"),
        leg_list("segmentsEquipmentDescription").alias("aircraft"),
        leg_list("segmentsDistance").alias("distances"),
    )


def explode_segments(itins: DataFrame) -> DataFrame:
    """One row per leg: the five leg lists zipped by position, then exploded once.

    A NULL list counts as empty (a NULL argument would make the whole zip NULL); shorter
    lists give NULL at missing positions. Zipping first means a code is only ever paired
    with the name at its own position, never a cross product of the lists.
    """
    lists = itins.select(
        "legId",
        leg_list_or_empty("segmentsDepartureAirportCode").alias("departure_airport"),
        leg_list_or_empty("segmentsArrivalAirportCode").alias("arrival_airport"),
        leg_list_or_empty("segmentsAirlineCode").alias("airline_code"),
        leg_list_or_empty("segmentsAirlineName").alias("airline_name"),
        leg_list_or_empty("segmentsEquipmentDescription").alias("aircraft"),
    )
    zipped = F.arrays_zip("departure_airport", "arrival_airport", "airline_code", "airline_name", "aircraft")
    return lists.select("legId", F.posexplode(zipped).alias("leg_index", "leg")).select(
        "legId",
        F.col("leg_index").cast("int").alias("leg_index"),
        F.col("leg.departure_airport").alias("departure_airport"),
        F.col("leg.arrival_airport").alias("arrival_airport"),
        F.col("leg.airline_code").alias("airline_code"),
        F.col("leg.airline_name").alias("airline_name"),
        F.col("leg.aircraft").alias("aircraft"),
    )


def zip_airline_segments(itins: DataFrame) -> DataFrame:
    """legId with airline codes paired to names by position over the longer list.

    If either column is NULL the zip is NULL and ``explode_outer`` gives one (NULL, NULL) row.
    """
    zipped = F.arrays_zip(
        leg_list("segmentsAirlineCode").alias("airline_code"),
        leg_list("segmentsAirlineName").alias("airline_name"),
    )
    return itins.select("legId", F.explode_outer(zipped).alias("pair")).select(
        "legId", F.col("pair.airline_code").alias("airline_code"), F.col("pair.airline_name").alias("airline_name")
    )


def distinct_airline_sequences(itins: DataFrame) -> DataFrame:
    """Distinct unsplit (code text, name text) pairs."""
    return itins.select(
        F.col("segmentsAirlineCode").alias("airline_codes"), F.col("segmentsAirlineName").alias("airline_names")
    ).distinct()


def distinct_aircraft_sequences(itins: DataFrame) -> DataFrame:
    """Distinct unsplit aircraft description texts (NULL is one value)."""
    return itins.select(F.col("segmentsEquipmentDescription").alias("aircraft_types")).distinct()


def distinct_airlines(itins: DataFrame) -> DataFrame:
    """Distinct per-leg (airline_code, airline_name) pairs, aligned by position."""
    return zip_airline_segments(itins).select("airline_code", "airline_name").distinct()


def distinct_aircraft_types(itins: DataFrame) -> DataFrame:
    """Distinct items of every equipment list (empty items kept, NULL lists add nothing)."""
    return itins.select(F.explode(leg_list("segmentsEquipmentDescription")).alias("aircraft_type")).distinct()


def segment_airports(itins: DataFrame) -> DataFrame:
    """Every departure and arrival item of every leg list (one scan, repeats kept)."""
    both = F.concat(
        leg_list_or_empty("segmentsDepartureAirportCode"), leg_list_or_empty("segmentsArrivalAirportCode")
    )
    return itins.select(F.explode(both).alias("airport_code"))


def distinct_segment_airports(itins: DataFrame) -> DataFrame:
    """The set of codes any leg departs from or arrives at, connections included."""
    return segment_airports(itins).distinct()


def leg_airport_codes(itins: DataFrame) -> DataFrame:
    """Distinct leg airport codes to resolve: empty items and NULL columns left out."""
    return distinct_segment_airports(itins).where(F.col("airport_code") != "")
