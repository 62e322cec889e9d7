"""Airports close to each other."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.values import is_blank
from fareflow.operators.lineage import checkpoint

EARTH_KM = 6371.0
# The width of a cell in the first round, in earth radii: about 64 km.
FIRST_CELL = 0.01


def airport_places(responses: DataFrame) -> DataFrame:
    """airport_code, latitude and longitude, from the latest usable match of each code."""
    usable = responses.where((F.col("sub_type") == "AIRPORT") & (F.col("status") == 200))
    found = usable.select("fetched_at", "response_id", F.posexplode("data").alias("pos", "m"))
    latitude, longitude = F.col("m.geoCode.latitude"), F.col("m.geoCode.longitude")
    # NaN counts as greater than any number, so it isn't between these.
    found = found.where(~is_blank("m.iataCode") & latitude.between(-90, 90) & longitude.between(-180, 180))
    latest = F.max_by(F.struct(latitude.alias("latitude"), longitude.alias("longitude")), F.struct("fetched_at", "response_id", -F.col("pos")))
    return found.groupBy(F.col("m.iataCode").alias("airport_code")).agg(latest.alias("_p")).select("airport_code", "_p.*")


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """The great-circle distance of two places given in degrees."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    square = half(latitude, other_latitude) ** 2 + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _points(places: DataFrame) -> DataFrame:
    """Places with x, y and z on a globe of radius 1."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return checkpoint(places.withColumns({"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}))


def _neighbours(asking: DataFrame, points: DataFrame, width: float) -> DataFrame:
    """airport_code, nearby_code and distance_km of other airports in the same cell or one next to it.

    Places lie in cubic cells around the centre of the earth, so the date line and the poles are like any
    other place. All airports within one cell's width are found, and some beyond it.
    """
    around = F.array(*[F.struct(*[F.lit(d).alias(a) for a, d in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)])
    near = points.select(*[F.col(c).alias(f"_{c}") for c in points.columns])
    cell = lambda axis: F.floor(F.col(axis) / width)
    looks = asking.withColumn("_step", F.explode(around)).withColumns({f"_c{a}": cell(a) + F.col(f"_step.{a}") for a in "xyz"})
    held = near.withColumns({f"_c{a}": cell(f"_{a}") for a in "xyz"})
    pairs = looks.join(held, ["_cx", "_cy", "_cz"]).where(F.col("airport_code") != F.col("_airport_code"))
    return pairs.select(
        "airport_code", F.col("_airport_code").alias("nearby_code"),
        distance_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude")).alias("distance_km"),
    )


def airports_within(places: DataFrame, km: float) -> DataFrame:
    """airport_code, nearby_code and distance_km of all airports at most ``km`` apart, each pair both ways."""
    points = _points(places)
    # A straight line is shorter than the way over the ground; a metre is added for rounding.
    pairs = _neighbours(points, points, (km + 0.001) / EARTH_KM)
    return checkpoint(pairs.where(F.col("distance_km") <= km))


def nearest_airports(places: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest other airports of every airport: airport_code, rank, nearby_code and distance_km.

    An airport looks into its own cell and those around it, which hold everything within one cell's width.
    If that is too little, it looks again in cells twice as wide.
    """
    points = _points(places)
    order = Window.partitionBy("airport_code").orderBy(F.round("distance_km", 3), "nearby_code")
    asking, width, found = points, FIRST_CELL, None
    while True:
        pairs = _neighbours(asking, points, width)
        last = width >= 2
        if not last:
            # A straight line of the cell's width is shorter than the way over the ground; a metre is left for rounding.
            pairs = pairs.where(F.col("distance_km") <= width * EARTH_KM - 0.001)
        ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        if not last:
            ranked = ranked.withColumn("_all", F.count(F.lit(1)).over(Window.partitionBy("airport_code"))).where(F.col("_all") == count)
        ranked = checkpoint(ranked.select("airport_code", "rank", "nearby_code", "distance_km"))
        found = ranked if found is None else found.union(ranked)
        asking = checkpoint(asking.join(ranked.where("rank = 1"), "airport_code", "left_anti"))
        if last or asking.isEmpty():
            return found
        width *= 2
