"""Removal of lines that many documents share.

A line's key is the line without the white space at its ends and with A to Z lower-cased. Keys
of enough characters are hashed (128 bits) and counted over documents. A key found in enough
documents loses its lines everywhere but in the document with the largest id that holds it. The
other lines stay in their places.

Only hashes, ids and positions travel for the counting; each document emits a key once, and the
counts combine before the shuffle, so a line that a third of all documents hold costs one row
per task. The text moves once, to meet the list of its dropped hashes.

Defined results: a null or empty text is one empty line and becomes an empty text; rows are
counted as documents, so a repeated row counts again; of rows that share the largest id all keep
the line; a null id counts and is below every other id; all columns stay, except that columns
called n_lines and n_dropped are replaced.
"""

from __future__ import annotations

from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.joins import broadcast_rows, checked_broadcast
from fareflow.operators.lineage import checkpoint

WHITE = b" \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCS = 5
SHARED_ROW_BYTES = 100


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line's key, or None if the key is too short to count."""
    key = line.strip(WHITE)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return blake2b(key.lower(), digest_size=16).digest()


def _hashes(min_chars: int):
    @F.pandas_udf("array<binary>")
    def hashes(texts: pd.Series) -> pd.Series:
        def one(text):
            found = (line_hash(x, min_chars) for x in (text or "").encode().split(b"\n"))
            return list(dict.fromkeys(x for x in found if x))

        return texts.map(one)

    return hashes


def _without(min_chars: int):
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        def one(text, drop):
            lines = (text or "").encode().split(b"\n")
            if drop is None or not len(drop):
                return text or "", len(lines), 0
            gone = {bytes(x) for x in drop}
            kept = [x for x in lines if line_hash(x, min_chars) not in gone]
            return b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)

        rows = [one(t, d) for t, d in zip(texts, drops, strict=True)]
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return without


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """The documents with shared lines removed from the text, and n_lines and n_dropped added."""
    lines = docs.select(F.col(id_col).alias("_holder"), F.explode(_hashes(min_chars)(text_col)).alias("_hash"))
    holders = lines.groupBy("_hash").agg(F.count(F.lit(1)).alias("_docs"), F.max("_holder").alias("_keeper"))
    # Checkpointed, so that its size can be checked, and a join that shuffles may split a frequent line.
    shared = checkpoint(holders.where(F.col("_docs") >= min_docs).select("_hash", "_keeper"))
    drops = (
        lines.join(checked_broadcast(shared, broadcast_rows(SHARED_ROW_BYTES)), "_hash")
        .where(~F.col("_holder").eqNullSafe(F.col("_keeper")))
        .groupBy("_holder")
        .agg(F.collect_set("_hash").alias("_drops"))
    )
    cleaned = docs.join(drops, docs[id_col].eqNullSafe(drops["_holder"]), "left")
    cleaned = cleaned.withColumn("_out", _without(min_chars)(F.col(text_col), F.col("_drops")))
    kept = [F.col("_out.text").alias(c) if c == text_col else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(*kept, "_out.n_lines", "_out.n_dropped")
