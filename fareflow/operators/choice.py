"""Learning from bookings: which of the tickets shown do travellers choose?

A ticket's score is a weighted sum of its fare, stops, duration and aircraft, some of them weighted
anew for travellers who mind the price less or want direct flights. The weights are those of a
logistic regression on differences between the booked ticket and each ticket passed over, so
whatever all tickets of a request share cancels out.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.constants import BUSINESS_PREFERENCES
from fareflow.functions.values import duration_minutes, is_valid_fare
from fareflow.operators.features import candidate_tickets, least_preferences
from fareflow.operators.joins import checked_broadcast
from fareflow.operators.ranking import booked_tickets
from fareflow.schemas import PREFERENCE_FIELDS

PREFERRED = dict(zip(PREFERENCE_FIELDS, BUSINESS_PREFERENCES, strict=True))


def described_candidates(requests: DataFrame, prefs: DataFrame) -> DataFrame:
    """request_id, pos, offerId and the numbers ``x`` that describe each candidate to its requester.

    An unknown fare or duration counts as the mean of its list. Unknown travellers have no wishes.
    """
    shown = candidate_tickets(requests)
    traveller = checked_broadcast(least_preferences(prefs), bound=prefs)
    request = Window.partitionBy("request_id")
    known = lambda c: F.coalesce(c, F.avg(c).over(request), F.lit(0.0))
    fare = known(F.when(is_valid_fare("total_fare") & (F.col("total_fare") > 0), F.log("total_fare")))
    minutes = known(F.log1p(duration_minutes("travel_duration")))
    flag = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    direct = flag(F.col("is_non_stop"))
    wishes = lambda field: flag(F.col(field) == PREFERRED[field])
    aircraft = flag(F.col("segments_aircraft_description") == F.col("aircraft_type_preference"))
    unhurried = wishes("price_sensitivity")
    x = F.array(fare, direct, minutes, aircraft, fare * unhurried, direct * wishes("stopover_preference"), minutes * unhurried)
    return shown.join(traveller, "user_id", "left").select("request_id", "pos", "offerId", x.alias("x"))


def train_choice(candidates: DataFrame, outcomes: DataFrame, path: str) -> None:
    """Fit the weights to :func:`described_candidates` whose request ended in a booking; store them.

    Without any such request there are no weights, and every ticket scores 0.
    """
    tickets = candidates.dropDuplicates(["request_id", "offerId"])
    booked = booked_tickets(outcomes).select("request_id", F.col("offer_id").alias("booked"))
    chosen = tickets.join(booked.withColumnRenamed("booked", "offerId"), ["request_id", "offerId"])
    chosen = chosen.select("request_id", F.col("offerId").alias("booked"), F.col("x").alias("best"))
    pairs = tickets.join(chosen, "request_id").where(F.col("offerId") != F.col("booked"))
    # Each pair counts in both directions, so no side is the usual one.
    sides = pairs.select(F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.zip_with("best", "x", lambda a, b: a - b).alias("d")),
        F.struct(F.lit(0.0).alias("label"), F.zip_with("x", "best", lambda a, b: a - b).alias("d")),
    )).alias("s"))
    rows = sides.select("s.label", array_to_vector("s.d").alias("features"))
    weights = []
    if not rows.isEmpty():
        weights = LogisticRegression(fitIntercept=False, regParam=0.001).fit(rows).coefficients.tolist()
    candidates.sparkSession.createDataFrame([(weights,)], "weights array<double>").write.parquet(path)


def score_choice(candidates: DataFrame, path: str) -> DataFrame:
    """request_id, pos, score, rank by stored weights; ties keep the order of the list."""
    weights = candidates.sparkSession.read.parquet(path).first()["weights"]
    score = F.round(sum((F.col("x")[i] * w for i, w in enumerate(weights)), F.lit(0.0)), 6)
    order = Window.partitionBy("request_id").orderBy(F.col("score").desc(), "pos")
    return candidates.select("request_id", "pos", score.alias("score")).withColumn("rank", F.row_number().over(order))


def random_first_share(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row: the share of booked tickets that random order would rank first."""
    listed = requests.dropDuplicates(["request_id"]).join(booked_tickets(outcomes), "request_id")
    copies = F.size(F.filter("candidate_tickets", lambda t: t["offerId"] == F.col("offer_id")))
    chance = F.when(copies > 0, copies / F.size("candidate_tickets"))
    return listed.agg(F.avg(chance).alias("random_first_share"))
