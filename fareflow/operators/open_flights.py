"""Recommendations out of all itineraries found: the best flights still to depart for every traveller.

Scores depend on a traveller's preferences only, so travellers with equal preferences share one
list. Tickets with equal categories share one score, so the first few of each such group are all
that can be recommended. What is left is scored in blocks of preferences against blocks of tickets,
and each pair of blocks returns no more than the list length for each set of preferences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.constants import COSINE_EPS
from fareflow.functions.values import is_valid_fare, nan_to_null, text_boolean
from fareflow.operators.features import KEY_SEPARATOR, encode, least_preferences
from fareflow.operators.joins import checked_broadcast
from fareflow.operators.lineage import checkpoint
from fareflow.operators.model import Model
from fareflow.schemas import PREFERENCE_FIELDS, TICKET_FIELD_NAMES

BLOCK_ROWS = 2048


def open_tickets(itins: DataFrame, since: str) -> DataFrame:
    """One ticket per itinerary that departs on or after ``since``, typed like flown tickets.

    The row of the latest search counts, then the one landed last, then the cheapest (rows without a
    valid fare last). Text that doesn't cast, such as a list of several legs, is NULL.
    """
    ticket = [
        F.col("flightDate"),
        F.col("startingAirport"),
        F.col("destinationAirport"),
        F.col("travelDuration"),
        text_boolean("isNonStop"),
        nan_to_null("totalFare"),
        F.col("segmentsDepartureTimeEpochSeconds").try_cast("long"),
        F.col("segmentsArrivalTimeEpochSeconds").try_cast("long"),
        F.col("segmentsEquipmentDescription"),
        F.col("segmentsDistance").try_cast("int"),
    ]
    named = [value.alias(name) for name, value in zip(TICKET_FIELD_NAMES, ticket, strict=True)]
    cheap = F.when(is_valid_fare("totalFare"), -F.col("totalFare")).alias("cheap")
    latest = F.max(F.struct("searchDate", "ingested_at", cheap, *named)).alias("t")
    rows = itins.where(F.col("flightDate") >= F.lit(since).cast("date")).groupBy("legId").agg(latest)
    return rows.select("legId", *[F.col(f"t.{name}").alias(name) for name in TICKET_FIELD_NAMES])


def _blocks(rows: DataFrame, key: str, vector: str, name: str) -> DataFrame:
    """Rows (key, vector) gathered into lists of about ``BLOCK_ROWS`` each."""
    count = max(1, -(-rows.count() // BLOCK_ROWS))
    item = F.struct(F.col(key).alias("key"), F.col(vector).alias("vector"))
    return rows.groupBy(F.pmod(F.xxhash64(key), F.lit(count)).alias("block")).agg(F.collect_list(item).alias(name)).select(name)


def _best_of_blocks(top: int):
    def unit(rows) -> np.ndarray:
        vectors = np.stack([r["vector"] for r in rows])
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), COSINE_EPS)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for profiles, tickets in zip(batch["profiles"], batch["tickets"], strict=True):
                tickets = sorted(tickets, key=lambda t: t["key"])
                legs = np.array([t["key"] for t in tickets], dtype=object)
                scores = unit(profiles) @ unit(tickets).T
                # A stable sort keeps ties in order of the itinerary id.
                first = np.argsort(-np.round(scores, 6), axis=1, kind="stable")[:, :top]
                yield pd.DataFrame({
                    "profile": np.repeat([p["key"] for p in profiles], first.shape[1]),
                    "legId": legs[first].ravel(),
                    "score": np.take_along_axis(scores, first, axis=1).ravel(),
                })

    return best


def recommend_open_tickets(tickets: DataFrame, prefs: DataFrame, model: Model, top: int = 10) -> DataFrame:
    """user_id, rank, legId, score: the ``top`` tickets of every traveller with preferences.

    The order is by score rounded to 6 places, highest first, then by itinerary id.
    """
    alike = Window.partitionBy("slots").orderBy("legId")
    leading = encode(tickets, "ticket", model.vocab, "slots").withColumn("place", F.row_number().over(alike)).where(F.col("place") <= top)
    scored = checkpoint(model.project(leading, "ticket", "v").select("legId", "v"))

    # A missing preference has the category 'None' in the model.
    users = least_preferences(prefs).fillna("None", PREFERENCE_FIELDS)
    users = users.withColumn("profile", F.concat_ws(KEY_SEPARATOR, *PREFERENCE_FIELDS))
    profiles = checkpoint(model.project(users.dropDuplicates(["profile"]), "user", "u").select("profile", "u"))

    # Each row is a block, not a ticket or a traveller.
    pairs = _blocks(scored, "legId", "v", "tickets").crossJoin(_blocks(profiles, "profile", "u", "profiles"))
    best = pairs.mapInPandas(_best_of_blocks(top), "profile string, legId string, score double")
    order = Window.partitionBy("profile").orderBy(F.round("score", 6).desc(), "legId")
    ranked = checkpoint(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return users.join(checked_broadcast(ranked), "profile").select("user_id", "rank", "legId", "score")
