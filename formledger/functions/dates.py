"""Filing date parsing.

Filing tables carry dates as text in many spellings. ``parse_sec_date`` tries a
fixed list of layouts in order and takes the first that parses; every layout is
guarded by a regular expression so that lenient casts never accept partial text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formledger.functions.text import strip_ws

ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DAY_MON_YEAR = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"
EIGHT_DIGITS = r"^[0-9]{8}$"
SLASHED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
WHOLE_NUMBER = r"^-?[0-9]{1,18}$"


def _guarded(text: Column, pattern: str, fmt: str) -> Column:
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def _clean(c: Column) -> Column:
    return strip_ws(F.regexp_replace(c.cast("string"), r"\.0+$", ""))


def parse_sec_date(c: Column, profile: str = "full") -> Column:
    """Parse a filing date text into a ``date``.

    ``full``: ISO ``yyyy-m-d``; ``d-MON-yyyy`` (month abbreviation in any case);
    ``yyyyMMdd``; ``MM/dd/yyyy``; ``dd/MM/yyyy``; a whole number whose absolute
    value lies in 19000101..21001231 read as ``yyyyMMdd``; finally the first eight
    digits once non-digits are removed, when their year is 1990..2035.

    ``short``: only ``d-MON-yyyy`` and ISO, the layouts the purge and load audit accept.
    Impossible dates (``31-FEB-2024``), blanks and anything else give NULL.
    """
    t = _clean(c)
    if profile == "short":
        return F.coalesce(_guarded(t, DAY_MON_YEAR, "d-MMM-yyyy"), _guarded(t, ISO, "yyyy-M-d"))
    if profile != "full":
        raise ValueError(f"unknown date profile {profile!r}")
    whole = F.when(t.rlike(WHOLE_NUMBER), F.abs(t.cast("long")))
    digits = F.regexp_replace(t, r"[^0-9]", "")
    first8 = F.substring(digits, 1, 8)
    return F.coalesce(
        _guarded(t, ISO, "yyyy-M-d"),
        _guarded(t, DAY_MON_YEAR, "d-MMM-yyyy"),
        _guarded(t, EIGHT_DIGITS, "yyyyMMdd"),
        _guarded(t, SLASHED, "M/d/yyyy"),
        _guarded(t, SLASHED, "d/M/yyyy"),
        F.when(whole.between(19000101, 21001231), F.try_to_date(whole.cast("string"), "yyyyMMdd")),
        F.when(
            (F.length(digits) >= 8) & F.substring(digits, 1, 4).cast("int").between(1990, 2035),
            F.try_to_date(first8, "yyyyMMdd"),
        ),
    )


def filing_date_text(c: Column) -> Column:
    """Rewrite ``d-Mon-yyyy``, ISO or ``yyyyMMdd`` as upper-case ``DD-MON-YYYY``.

    Blank gives ``""``; any other text passes through trimmed.
    """
    t = strip_ws(F.coalesce(c, F.lit("")))
    parsed = F.coalesce(
        _guarded(t, DAY_MON_YEAR, "d-MMM-yyyy"),
        _guarded(t, ISO, "yyyy-M-d"),
        _guarded(t, EIGHT_DIGITS, "yyyyMMdd"),
    )
    return F.when(t == "", F.lit("")).otherwise(F.coalesce(F.upper(F.date_format(parsed, "dd-MMM-yyyy")), t))
