"""Per-leg text columns: one item per flight leg, joined by the two characters ``||``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.constants import LEG_SEPARATOR, LEG_SEPARATOR_RE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leg_list(c: str | Column) -> Column:
    """Split a leg column into its items: empty items are kept, NULL stays NULL.

    The separator is matched literally (an unescaped ``||`` would split between characters),
    and the limit -1 keeps trailing empty items, so ``pack_legs(leg_list(c)) == c``.
    """
    return F.split(_col(c), LEG_SEPARATOR_RE, -1)


def leg_list_or_empty(c: str | Column) -> Column:
    """Like :func:`leg_list` but a NULL column counts as a list with no legs."""
    return F.coalesce(leg_list(c), F.array().cast("array<string>"))


def pack_legs(items: str | Column) -> Column:
    """Join a list of leg items back into the stored text form."""
    return F.concat_ws(LEG_SEPARATOR, _col(items))


def packed_or_empty(c: str | Column) -> Column:
    """A stored leg column for the fact table: the text unchanged, a missing list as ''."""
    return F.coalesce(_col(c), F.lit(""))
