"""SQL spellings of the cleaning rules, for writing reference SQL over the raw tables.

They mirror ``formledger.functions`` rule for rule and are used to build the
DuckDB-dialect reference queries that the tests compare the Spark jobs with.
"""

from __future__ import annotations


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def upper_trim(x: str) -> str:
    return f"upper({strip_ws(x)})"


def digits_to_long(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) BETWEEN 1 AND 18 THEN CAST({d} AS BIGINT) END)"


NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(x: str) -> str:
    t = strip_ws(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({t}, '{NUMBER}') AND isfinite({v}) THEN {v} END)"


def _guard(t: str, pattern: str, fmt: str) -> str:
    return f"CASE WHEN regexp_matches({t}, '{pattern}') THEN CAST(try_strptime({t}, '{fmt}') AS DATE) END"


def parse_date(x: str, profile: str = "full") -> str:
    t = strip_ws(f"regexp_replace(CAST({x} AS VARCHAR), '\\.0+$', '')")
    iso = _guard(t, "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "%Y-%m-%d")
    dmy = _guard(t, "^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "%d-%b-%Y")
    if profile == "short":
        return f"COALESCE({dmy}, {iso})"
    ymd = _guard(t, "^[0-9]{8}$", "%Y%m%d")
    mdy = _guard(t, "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%m/%d/%Y")
    dmy2 = _guard(t, "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%d/%m/%Y")
    whole = f"(CASE WHEN regexp_matches({t}, '^-?[0-9]{{1,18}}$') THEN abs(CAST({t} AS BIGINT)) END)"
    num = (
        f"CASE WHEN {whole} BETWEEN 19000101 AND 21001231 "
        f"THEN CAST(try_strptime(CAST({whole} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )
    digits = f"regexp_replace({t}, '[^0-9]', '', 'g')"
    last = (
        f"CASE WHEN length({digits}) >= 8 AND TRY_CAST(substr({digits}, 1, 4) AS INTEGER) BETWEEN 1990 AND 2035 "
        f"THEN CAST(try_strptime(substr({digits}, 1, 8), '%Y%m%d') AS DATE) END"
    )
    return f"COALESCE({iso}, {dmy}, {ymd}, {mdy}, {dmy2}, {num}, {last})"


def relationship_role(rel: str) -> str:
    r = f"lower({rel})"
    return (
        f"CASE WHEN {r} LIKE '%director%' AND {r} LIKE '%officer%' THEN 'Director & Officer' "
        f"WHEN {r} LIKE '%director%' THEN 'Director' WHEN {r} LIKE '%officer%' THEN 'Officer' "
        f"WHEN {r} LIKE '%10%' THEN '10% Owner' ELSE 'Other' END"
    )


def clean_relationship(rel: str) -> str:
    return f"COALESCE(NULLIF({strip_ws(rel)}, ''), 'Unknown')"


def executive_role(title: str, rel: str) -> str:
    t = f"upper({strip_ws(title)})"
    return (
        f"CASE WHEN regexp_matches({t}, '\\bCEO\\b|CHIEF EXECUTIVE') THEN 'CEO' "
        f"WHEN regexp_matches({t}, '\\bCFO\\b|CHIEF FINANCIAL') THEN 'CFO' "
        f"WHEN regexp_matches({t}, '\\bCOB\\b|CHAIRMAN OF THE BOARD|CHAIR OF THE BOARD') THEN 'COB (Chairman)' "
        f"WHEN regexp_matches({t}, '\\bCXO\\b|CHIEF \\w+ OFFICER') THEN 'Officer (C-Suite)' "
        f"ELSE {relationship_role(clean_relationship(rel))} END"
    )
