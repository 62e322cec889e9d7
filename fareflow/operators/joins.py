"""Lookup joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Budget for one broadcast side. A side within it is broadcast; a larger one is
# shuffle-joined, where adaptive execution splits skewed keys of the large side.
MAX_BROADCAST_BYTES = 200 * 1024 * 1024
# The row bound for lookup rows of about 100 bytes (a code or category and a few numbers).
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_rows(row_bytes: int) -> int:
    """How many rows of about ``row_bytes`` bytes fit the broadcast budget."""
    return max(1, MAX_BROADCAST_BYTES // max(1, row_bytes))


def vector_rows(hidden: int) -> int:
    """The row bound for rows that carry ``hidden`` doubles (weight rows, moments)."""
    return broadcast_rows(8 * hidden + 64)


def checked_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small`` unchanged.

    The count looks only as far as ``max_rows + 1`` rows, so checking a large side is cheap.
    ``bound``, when given, is a DataFrame with at least as many rows as ``small`` (the table
    an aggregate or projection of ``small`` reads); counting it instead proves the same bound
    without running that aggregate an extra time.
    """
    n = (small if bound is None else bound).limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a lookup table, broadcasting it when its checked size allows."""
    return big.join(checked_broadcast(small, max_rows), on, how)
