"""Numeric parsing of filing text and sanitising of vendor numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formledger.functions.text import strip_ws

# A plain decimal number, optionally signed, with an optional exponent. Spelled-out
# values such as ``nan``, ``None``, ``N/A`` or ``1d`` do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become NULL."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(c: Column) -> Column:
    """Parse trimmed text as a double; anything that is not a finite number is NULL."""
    t = strip_ws(c)
    return finite_or_null(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def sanitize_long(c: Column) -> Column:
    """A double read as an integer: rounded when within 1e-9 of a whole number, else truncated."""
    d = finite_or_null(c.cast("double"))
    r = F.round(d)
    return F.when(F.abs(d - r) <= 1e-9, r).otherwise(F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))).cast("long")
