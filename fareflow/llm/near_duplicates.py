"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; a bit is set when it is set in over half of the hashes of
the document's word shingles. Documents are linked when their fingerprints differ in few bits,
and links that meet join into one group.

Pairs are found on a grid. Each half of a fingerprint is cut into 16 segments of two bits, and
the number of set bits in each gives a point with 16 coordinates. The Manhattan distance of two
points never exceeds the number of differing bits. Fingerprints that differ in at most three bits
differ in at most one bit in one of their halves, so there their points are equal or neighbours.
Each fingerprint therefore stands in the cell of its own point and in the cells one step up, and
an equi-join on cells finds every such pair; then the bits are compared.

Exact copies, and all texts with equal fingerprints, are grouped before the join, so they cost
one row and no pairs.

Defined results: a null, empty or blank text has the fingerprint zero and is linked like any
other; a text with fewer words than a shingle is hashed whole; a group's id is its smallest
document id, null if all its ids are null; a repeated row is in the group of its twin; all columns
stay, except that columns called fingerprint and component_id are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components
from fareflow.operators.lineage import checkpoint

SEED = 42
# Shingles hashed at once, which bounds the memory that a very long text takes.
BLOCK = 1 << 16
ODD_BITS = 0x55555555


def simhash(text: str | None, words_per_shingle: int) -> int:
    """The fingerprint as an unsigned integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[words_per_shingle - 1 :].tolist() or [len(joined)]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK], strict=False)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((simhash(t, words_per_shingle) for t in texts), np.uint64, len(texts))
            yield pd.Series(prints.view(np.int64))

    return hashed(text)


def _cell(half: Column) -> Column:
    """The grid cell of 32 bits: sixteen two-bit fields, each the number of bits set in it."""
    return half.bitwiseAND(ODD_BITS) + F.shiftright(half, 1).bitwiseAND(ODD_BITS)


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): each pair of distinct values in ``prints`` (fp) that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds pairs that differ in at most 3 bits")
    halves = F.array(F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF))
    cells = prints.select("fp", F.posexplode(halves).alias("half", "bits")).select("fp", "half", _cell(F.col("bits")).alias("cell"))
    # A field of value 2 is full: bit 1 of it is set and there is no cell above.
    steps = F.array(*[F.when(F.col("cell").bitwiseAND(2 << 2 * i) == 0, F.col("cell") + (1 << 2 * i)) for i in range(16)])
    up = cells.select(F.col("fp").alias("b"), "half", F.explode(F.array_compact(steps)).alias("cell"), F.lit(True).alias("above"))
    same = cells.select(F.col("fp").alias("b"), "half", "cell", F.lit(False).alias("above"))
    reach = same.union(up)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = cells.withColumnRenamed("fp", "a").join(reach, ["half", "cell"]).where(near & (F.col("above") | (F.col("a") < F.col("b"))))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    words_per_shingle: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``."""
    prints = checkpoint(docs.select(F.col(id_col), fingerprint(F.col(text_col), words_per_shingle).alias("fingerprint")))
    nodes = checkpoint(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("least")))
    roots = connected_components(close_pairs(nodes.select("fp"), max_bits))
    grouped = nodes.join(roots, nodes["fp"] == roots["node"])
    # Checkpointed, so that the join reads it as it is and may split a root with very many fingerprints.
    least = checkpoint(grouped.groupBy("root").agg(F.min("least").alias("group_least")))
    linked = grouped.join(least, "root").select(F.col("fp").alias("linked_fp"), "group_least")
    named = nodes.join(linked, nodes["fp"] == linked["linked_fp"], "left")
    named = checkpoint(named.select("fp", F.coalesce("group_least", "least").alias("component_id")))
    return prints.join(named, prints["fingerprint"] == named["fp"]).select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays."""
    groups = near_duplicate_groups(docs, id_col=id_col, **settings)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept"]), "left_semi")
