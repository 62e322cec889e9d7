"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

Every record is hashed into one of a fixed number of slots, for good. Bytes are summed per slot,
and a map, one row for each slot, says which shard holds the slot. Rebalancing never rehashes a
record: it edits the map, moving slots from full shards to empty ones, and stores the result as
the next version. Sizes come out near equal because a slot is a small part of a shard.

Defined results: a null text has no bytes and counts its overhead only; a record with a null id
is placed by its text; equal records share a slot; an empty table gives a map of equally many
slots per shard; columns called size, text_crc32, slot and shard are replaced.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
OVERHEAD = 16
MAP_SCHEMA = "version int, slot int, shard int"


def with_slots(records: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Add each record's size in bytes, the CRC-32 of its text and its virtual slot."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    crc = F.crc32(text)
    return records.withColumns({
        "size": (F.octet_length(text) + F.lit(OVERHEAD)).cast("long"),
        "text_crc32": crc,
        "slot": F.pmod(F.xxhash64(F.col(id_col), crc), F.lit(slots)).cast("int"),
    })


def slot_bytes(slotted: DataFrame) -> dict[int, int]:
    """Bytes per slot: at most one row for each slot reaches the caller."""
    return {r["slot"]: r["n"] for r in slotted.groupBy("slot").agg(F.sum("size").alias("n")).collect()}


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The map of version 0: slots dealt to the shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalance(shard_of: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """Edit a map so that the shards hold near equal bytes, for the same or another shard count.

    Shards above the mean give slots away, largest first, as long as they stay at or above it;
    slots of shards that no longer exist are given away too. Each goes to the shard that then
    holds least. Then single slots move from the fullest to the emptiest shard while that narrows
    the gap between the two.
    """
    new = list(shard_of)
    held: list[list[int]] = [[] for _ in range(shards)]
    total = [0] * shards
    away = []
    for slot, shard in enumerate(new):
        if shard < shards:
            held[shard].append(slot)
            total[shard] += sizes.get(slot, 0)
        else:
            away.append(slot)
    mean = sum(sizes.values()) / shards
    for shard, own in enumerate(held):
        for slot in sorted(own, key=lambda s: (-sizes.get(s, 0), s)):
            n = sizes.get(slot, 0)
            if n and total[shard] > mean and (total[shard] - n >= mean or n > mean):
                total[shard] -= n
                away.append(slot)
    least = [(n, shard) for shard, n in enumerate(total)]
    heapq.heapify(least)
    for slot in sorted(away, key=lambda s: (-sizes.get(s, 0), s)):
        n, shard = heapq.heappop(least)
        new[slot], total[shard] = shard, n + sizes.get(slot, 0)
        heapq.heappush(least, (total[shard], shard))
    for _ in range(len(new)):
        full, empty = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        moves = [s for s, shard in enumerate(new) if shard == full and 0 < sizes.get(s, 0) < gap]
        if not moves:
            break
        slot = min(moves, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        new[slot] = empty
        total[full] -= sizes[slot]
        total[empty] += sizes[slot]
    return new


def save_map(spark: SparkSession, shard_of: list[int], version: int, path: str) -> None:
    """Append one version of the map to the table of maps at ``path``."""
    rows = [(version, slot, shard) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The slot-to-shard map of one version, by default of the latest."""
    maps = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select("slot", "shard")


def assign_shards(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add the shard of every record. The map has one row for each slot, so it is broadcast."""
    return slotted.drop("shard").join(F.broadcast(slot_map), "slot")


def place_in_shard(sharded: DataFrame, slot_map: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``place``: 0, 1, ... within each shard, slot after slot.

    Records are numbered within their slot; counts of the slots before it in the shard are added.
    So the work is dealt over thousands of slots, not over a few shards.
    """
    counts = sharded.groupBy("slot").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "slot").select("slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy(*order_by))
    placed = sharded.withColumn("_row", within).join(F.broadcast(starts), "slot")
    return placed.withColumn("place", (F.col("_start") + F.col("_row") - 1).cast("long")).drop("_start", "_row")
