"""Scalar expressions: flags, trimming, fare validity and the text forms of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space (any kind, not only blanks) removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return _col(c).isNull() | (trimmed(c) == "")


def text_boolean(c: str | Column) -> Column:
    """'true' / 'false' after trimming, any case, as a boolean; anything else is NULL."""
    t = F.lower(trimmed(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def nonstop_flag(c: str | Column) -> Column:
    """1 when the text is 'true' (trimmed, any case), else 0; NULL gives 0."""
    return F.when(F.lower(trimmed(c)) == "true", F.lit(1)).otherwise(F.lit(0)).cast("int")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL and every other value are unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_valid_fare(c: str | Column) -> Column:
    """A fare is usable when it is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def double_text(c: str | Column) -> Column:
    """Shortest decimal text that reads back as the same double, never in exponent form.

    Spark's cast gives the shortest text (``99.5``, ``100.0``) but switches to an exponent at
    1e7 and below 1e-3; those values go through an exact decimal instead, with trailing zeros
    removed and at least one digit kept after the point.
    """
    c = _col(c)
    plain = c.cast("string")
    as_decimal = c.try_cast(T.DecimalType(38, 12)).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(as_decimal, r"0+$", ""), r"\.$", ".0")
    return F.when(plain.contains("E") & as_decimal.isNotNull(), stripped).otherwise(plain)


def duration_minutes(c: str | Column) -> Column:
    """The minutes of an ISO-8601 duration of days, hours and minutes (``P1DT2H5M``); NULL for other text."""
    c = trimmed(c)
    part = lambda unit: F.coalesce(F.regexp_extract(c, rf"(\d+){unit}", 1).try_cast("long"), F.lit(0))
    total = part("D") * 1440 + part("H") * 60 + part("M")
    return F.when(c.rlike(r"^P(\d+D)?(T(\d+H)?(\d+M)?)?$"), total)


def category_text(c: str | Column, dtype: T.DataType) -> Column:
    """The model category of a value: text as stored, a date as YYYY-MM-DD, a boolean as
    'True' / 'False', an integer without a point, a double as :func:`double_text`; NULL is
    the category 'None'."""
    c = _col(c)
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = double_text(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.DoubleType, T.FloatType))
