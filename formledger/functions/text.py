"""Text, identifier and flag cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag spellings read as true / false (compared after trimming and lower-casing).
TRUE_WORDS = ["1", "true", "y", "yes"]
FALSE_WORDS = ["0", "false", "n", "no"]


# The whitespace characters that are trimmed: space, tab, line feed, vertical tab,
# form feed and carriage return (the regular-expression class ``\s``).
WHITESPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column) -> Column:
    """Trim all leading and trailing whitespace (``trim`` alone leaves tabs).

    A character-set ``btrim`` rather than a regular expression: it runs on every
    join key, and is several times cheaper per value.
    """
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    return F.nullif(strip_ws(c), F.lit(""))


def upper_trim(c: Column) -> Column:
    return F.upper(strip_ws(c))


def clean_text(c: Column) -> Column:
    """Collapse whitespace runs to one space and trim; NULL becomes ``""``."""
    return F.coalesce(strip_ws(F.regexp_replace(c, r"(?U)\s+", " ")), F.lit(""))


def digits_to_long(c: Column) -> Column:
    """Keep the digits of an identifier and read them as an integer; NULL if none or too large."""
    return F.regexp_replace(c, r"[^0-9]", "").try_cast("long")


def normalize_flag(c: Column) -> Column:
    """``1/true/y/yes`` -> ``"1"``, ``0/false/n/no`` -> ``"0"``, anything else -> ``""``."""
    v = F.lower(strip_ws(c))
    return F.when(v.isin(TRUE_WORDS), F.lit("1")).when(v.isin(FALSE_WORDS), F.lit("0")).otherwise(F.lit(""))
