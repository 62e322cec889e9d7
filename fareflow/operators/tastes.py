"""The routes that travellers like, learned from what all of them flew and booked.

Alternating least squares gives every traveller and every route a short vector; a route suits a
traveller as far as their vectors agree. So travellers are shown routes that others with similar
flights took.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.config import checkpoint_root
from fareflow.functions.values import is_blank
from fareflow.operators.features import candidate_tickets
from fareflow.operators.joins import checked_broadcast
from fareflow.operators.lineage import checkpoint
from fareflow.operators.numbering import number_rows
from fareflow.operators.ranking import booked_tickets

ROUTE = ["start_airport", "dest_airport"]
SUGGESTIONS = 10


def route_uses(flights: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """user_id, start_airport, dest_airport and day of every flight taken and every ticket booked.

    Repeated rows count once. Rows without a traveller, a day or both airports are left out.
    """
    flown = flights.select("user_id", F.col("starting_airport").alias(ROUTE[0]), F.col("destination_airport").alias(ROUTE[1]), F.col("flight_date").alias("day"))
    booked = candidate_tickets(requests).join(booked_tickets(outcomes).withColumnRenamed("offer_id", "offerId"), ["request_id", "offerId"])
    booked = booked.select("user_id", F.col("starting_airport").alias(ROUTE[0]), F.col("destination_airport").alias(ROUTE[1]), F.col("flight_date").alias("day"))
    known = F.col("user_id").isNotNull() & F.col("day").isNotNull() & ~is_blank(ROUTE[0]) & ~is_blank(ROUTE[1])
    return flown.unionByName(booked).where(known).distinct()


def popular_routes(uses: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """The ``count`` routes that most travellers used, the most popular first."""
    travellers = uses.select("user_id", *ROUTE).distinct().groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("travellers"))
    return travellers.orderBy(F.desc("travellers"), *ROUTE).limit(count).select(*ROUTE)


def suggest_routes(uses: DataFrame, count: int = SUGGESTIONS, vector: int = 4, confidence: float = 10.0, shrinkage: float = 0.1, steps: int = 10) -> DataFrame:
    """The ``count`` most suitable routes for every traveller of ``uses``: user_id, rank, route and score.

    A route used before may be suggested again. Without uses the result is empty.
    """
    checkpoint_root(uses.sparkSession)
    times = checkpoint(uses.groupBy("user_id", *ROUTE).agg(F.count(F.lit(1)).cast("float").alias("times")))
    # The solver takes small integers for travellers and routes.
    travellers = checkpoint(number_rows(times.select("user_id").distinct(), [F.col("user_id")], "traveller").withColumn("traveller", F.col("traveller").cast("int")))
    routes = checkpoint(number_rows(times.select(*ROUTE).distinct(), [F.col(c) for c in ROUTE], "route").withColumn("route", F.col("route").cast("int")))
    if routes.isEmpty():
        return times.select("user_id", F.lit(1).alias("rank"), *ROUTE, F.lit(0.0).alias("score"))
    counts = times.join(checked_broadcast(routes), ROUTE).join(checked_broadcast(travellers), "user_id").select("traveller", "route", "times")
    solver = ALS(
        rank=vector, maxIter=steps, regParam=shrinkage, alpha=confidence, implicitPrefs=True, seed=1, checkpointInterval=5,
        userCol="traveller", itemCol="route", ratingCol="times",
    )
    best = solver.fit(counts).recommendForAllUsers(count).select("traveller", F.posexplode("recommendations").alias("pos", "r"))
    best = best.select("traveller", (F.col("pos") + 1).alias("rank"), "r.route", F.col("r.rating").cast("double").alias("score"))
    named = best.join(checked_broadcast(routes), "route").join(checked_broadcast(travellers), "traveller")
    return checkpoint(named.select("user_id", "rank", *ROUTE, "score"))


def suggest_to_newcomers(users: DataFrame, uses: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """The most popular routes, without a score, for every traveller who used none yet."""
    new = users.where(F.col("user_id").isNotNull()).select("user_id").distinct().join(uses.select("user_id").distinct(), "user_id", "left_anti")
    popular = [F.struct(F.lit(n).alias("rank"), *[F.lit(r[c]).alias(c) for c in ROUTE]) for n, r in enumerate(popular_routes(uses, count).collect(), 1)]
    if not popular:
        return new.select("user_id", F.lit(1).alias("rank"), *[F.lit("").alias(c) for c in ROUTE], F.lit(None).cast("double").alias("score")).limit(0)
    return new.select("user_id", F.inline(F.array(*popular))).withColumn("score", F.lit(None).cast("double"))


def suggestion_quality(uses: DataFrame, since: str, count: int = SUGGESTIONS) -> DataFrame:
    """One row: how many routes known travellers used from the day ``since`` on, and what share of them is
    among the suggestions learned from the days before, and among the most popular routes."""
    before = checkpoint(uses.where(F.col("day") < F.lit(since).cast("date")))
    later = uses.where(F.col("day") >= F.lit(since).cast("date")).select("user_id", *ROUTE).distinct()
    later = later.join(before.select("user_id").distinct(), "user_id", "left_semi")
    suggested = suggest_routes(before, count).select("user_id", *ROUTE, F.lit(1).alias("suggested"))
    popular = popular_routes(before, count).select(*ROUTE, F.lit(1).alias("popular"))
    found = later.join(suggested, ["user_id", *ROUTE], "left").join(F.broadcast(popular), ROUTE, "left")
    share = lambda c: F.try_divide(F.count(c), F.count(F.lit(1))).alias(f"{c}_share")
    return found.agg(F.count(F.lit(1)).alias("routes"), share("suggested"), share("popular"))
