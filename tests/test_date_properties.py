"""The filing date parser agrees with a plain-Python statement of its rules on generated texts."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formledger.functions import parse_sec_date

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def expected(text):
    """The parsing rules, layout by layout; the first layout that yields a real date wins."""
    if text is None:
        return None
    t = re.sub(r"\.0+$", "", text).strip(" \t\n\x0b\f\r")
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", t)
    if m and (v := _date(int(m[1]), int(m[2]), int(m[3]))):
        return v
    m = re.fullmatch(r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", t)
    if m and m[2].upper() in MONTHS and (v := _date(int(m[3]), MONTHS.index(m[2].upper()) + 1, int(m[1]))):
        return v
    m = re.fullmatch(r"(\d{4})(\d{2})(\d{2})", t)
    if m and (v := _date(int(m[1]), int(m[2]), int(m[3]))):
        return v
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
    if m and (v := _date(int(m[3]), int(m[1]), int(m[2]))):
        return v
    if m and (v := _date(int(m[3]), int(m[2]), int(m[1]))):
        return v
    if re.fullmatch(r"-?\d{1,18}", t):
        n = abs(int(t))
        if 19000101 <= n <= 21001231:
            s = str(n)
            if v := _date(int(s[:4]), int(s[4:6]), int(s[6:8])):
                return v
    digits = re.sub(r"[^0-9]", "", t)
    if len(digits) >= 8 and 1990 <= int(digits[:4]) <= 2035:
        return _date(int(digits[:4]), int(digits[4:6]), int(digits[6:8]))
    return None


years = st.integers(1985, 2040)
months = st.integers(0, 13)
days = st.integers(0, 32)
pad = st.sampled_from(["", " ", "\t", "  "])


@st.composite
def date_texts(draw):
    y, m, d = draw(years), draw(months), draw(days)
    mon = draw(st.sampled_from(MONTHS + ["Jan", "feb", "March", "XYZ"])) if 1 <= m <= 12 else "XYZ"
    layout = draw(st.sampled_from([
        f"{y}-{m}-{d}", f"{y:04d}-{m:02d}-{d:02d}", f"{d}-{mon}-{y}", f"{d:02d}-{mon}-{y}",
        f"{y:04d}{m:02d}{d:02d}", f"{y:04d}{m:02d}{d:02d}.0", f"{y:04d}{m:02d}{d:02d}.00",
        f"{m:02d}/{d:02d}/{y}", f"{d}/{m}/{y}", f"-{y:04d}{m:02d}{d:02d}", f"{y:04d}/{m:02d}/{d:02d}",
        f"{y}{m:02d}{d:02d}123", "", "N/A", f"{y}", f"{y}-{m}",
    ]))
    return draw(pad) + layout + draw(pad)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_texts(), min_size=1, max_size=40))
def test_parser_matches_the_rules(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "raw string")
    got = {r.raw: r.parsed for r in rows.select("raw", parse_sec_date(F.col("raw")).alias("parsed")).collect()}
    for t, v in got.items():
        assert v == expected(t), (t, v, expected(t))


def test_rules_cover_every_layout(spark):
    # One text per layout, valid and invalid; the parser and the rules must agree on each.
    texts = ["2024-1-5", " 05-jan-2024\t", "5-Jan-2024", "20240131.0", "02/29/2024", "31/01/2024", "13/13/2024",
             "-20240131", "2024/01/31", "31-FEB-2024", "2024", "20241301", "19891231", "x20240131y", "5-March-2024"]
    rows = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = {r.raw: r.parsed for r in rows.select("raw", parse_sec_date(F.col("raw")).alias("parsed")).collect()}
    assert {t: expected(t) for t in texts} == got
    assert sum(v is not None for v in got.values()) >= 9
