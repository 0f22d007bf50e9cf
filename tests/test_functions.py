import datetime as dt

import pytest
from pyspark.sql import functions as F

from formledger.functions import (
    clean_text,
    digits_to_long,
    filing_date_text,
    normalize_flag,
    parse_number,
    parse_sec_date,
    sanitize_long,
)

DATE_CASES = [
    ("31-MAR-2023", dt.date(2023, 3, 31)),
    ("2023-03-31", dt.date(2023, 3, 31)),
    ("20230331", dt.date(2023, 3, 31)),
    ("20230331.0", dt.date(2023, 3, 31)),
    ("-20230331", dt.date(2023, 3, 31)),
    ("2023.03.31", dt.date(2023, 3, 31)),
    ("1-mar-2023", dt.date(2023, 3, 1)),
    ("03/04/2023", dt.date(2023, 3, 4)),
    ("13/04/2023", dt.date(2023, 4, 13)),
    ("  31-Mar-2023\t", dt.date(2023, 3, 31)),
    ("31-FEB-2023", None),
    ("2023", None),
    ("1985.03.31", None),
    ("", None),
    (None, None),
    ("2023-03-31 junk", dt.date(2023, 3, 31)),
]


def test_parse_sec_date(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = dict(df.select("s", parse_sec_date(F.col("s")).alias("d")).collect())
    for s, want in DATE_CASES:
        assert got[s] == want, (s, got[s], want)


def test_parse_sec_date_short_profile(spark):
    df = spark.createDataFrame([("31-MAR-2023",), ("2023-3-31",), ("20230331",), ("03/31/2023",)], "s string")
    got = [r[0] for r in df.select(parse_sec_date(F.col("s"), "short")).collect()]
    assert got == [dt.date(2023, 3, 31), dt.date(2023, 3, 31), None, None]


def test_parse_number_rejects_words_and_non_finite(spark):
    cases = {"1500": 1500.0, "1500.0": 1500.0, " 12.3400 ": 12.34, "-5": -5.0, "1e3": 1000.0,
             "": None, "N/A": None, "nan": None, "None": None, "1d": None, "Infinity": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", parse_number(F.col("s"))).collect())
    assert got == cases


def test_flags_text_and_identifiers(spark):
    df = spark.createDataFrame(
        [(" TRUE ", "  A \t b ", "0000320193"), ("no", None, "cik 12"), ("maybe", "x", "none")], "f string, t string, c string"
    )
    rows = df.select(normalize_flag(F.col("f")), clean_text(F.col("t")), digits_to_long(F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [("1", "A b", 320193), ("0", "", 12), ("", "x", None)]


@pytest.mark.parametrize(
    "text,want", [("2024-01-02", "02-JAN-2024"), ("2-jan-2024", "02-JAN-2024"), ("20240102", "02-JAN-2024"),
                  ("", ""), (" odd ", "odd")]
)
def test_filing_date_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(filing_date_text(F.col("s"))).first()[0] == want


def test_whole_numbers_of_doubles(spark):
    cases = [(5.0, 5), (4.9999999999, 5), (-4.9999999999, -5), (4.6, 4), (-4.6, -4), (float("nan"), None), (float("inf"), None), (None, None)]
    df = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(cases)], "i int, x double")
    assert [r.n for r in df.select("i", sanitize_long(F.col("x")).alias("n")).orderBy("i").collect()] == [n for _, n in cases]
