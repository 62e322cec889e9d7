"""How much the flight network depends on each airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.constants import LEG_SEPARATOR_RE
from fareflow.functions.values import is_blank
from fareflow.operators.joins import MAX_BROADCAST_ROWS
from fareflow.operators.lineage import checkpoint

DAMPING = 0.85
# Steps between two checkpoints.
STEPS = 8


def connection_weights(itins: DataFrame) -> DataFrame:
    """(a, b, weight): how many different itineraries have a leg from a to b."""
    codes = lambda c: F.split(c, LEG_SEPARATOR_RE, -1)
    legs = F.explode(F.arrays_zip(codes("segmentsDepartureAirportCode").alias("a"), codes("segmentsArrivalAirportCode").alias("b")))
    legs = itins.select("legId", legs.alias("leg")).select("legId", "leg.a", "leg.b").where(~is_blank("a") & ~is_blank("b") & (F.col("a") != F.col("b")))
    return legs.distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))


def hub_importance(weights: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10) -> DataFrame:
    """The weighted PageRank of every airport of the connections (a, b, weight): airport_code and importance.

    Each step passes every airport's score along its connections and adds 1 for itself. Airports without
    connections onwards would hand theirs to all others evenly, which only scales all scores alike, so it is
    left out and the scores are brought to a sum of 1 at the end. Connections stay where they are; only the
    scores, one number an airport, travel to them.
    """
    onwards = weights.groupBy("a").agg(F.sum("weight").alias("_all"))
    links = checkpoint(weights.join(onwards, "a").select("a", "b", (damping * F.col("weight") / F.col("_all")).alias("share")))
    own = checkpoint(links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("airport_code"), F.lit(1.0).alias("score")))
    small = own.count() <= MAX_BROADCAST_ROWS
    scores, total = own, 0.0
    while True:
        for _ in range(STEPS):
            passed = links.join(F.broadcast(scores) if small else scores, links["a"] == scores["airport_code"])
            passed = passed.select(F.col("b").alias("airport_code"), (F.col("share") * F.col("score")).alias("score"))
            scores = own.union(passed).groupBy("airport_code").agg(F.sum("score").alias("score"))
        scores = checkpoint(scores)
        before, total = total, scores.agg(F.sum("score")).first()[0] or 0.0
        # Scores only grow, and by less in each step.
        if total - before <= tolerance * total:
            return scores.select("airport_code", (F.col("score") / F.lit(total or 1.0)).alias("importance"))
