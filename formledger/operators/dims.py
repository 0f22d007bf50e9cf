"""Cleaned dimensions over the raw filing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formledger.functions import (
    digits_to_long,
    parse_number,
    parse_sec_date,
    strip_ws,
    upper_trim,
)
from formledger.operators.dedupe import dedupe_latest

# Title patterns of executive roles, tried in this order on the upper-cased title.
EXECUTIVE_PATTERNS = [
    ("CEO", r"\bCEO\b|CHIEF EXECUTIVE"),
    ("CFO", r"\bCFO\b|CHIEF FINANCIAL"),
    ("COB (Chairman)", r"\bCOB\b|CHAIRMAN OF THE BOARD|CHAIR OF THE BOARD"),
    ("Officer (C-Suite)", r"\bCXO\b|CHIEF \w+ OFFICER"),
]


def dim_submission(submissions: DataFrame) -> DataFrame:
    """One row per accession: the latest archive year wins; three dates parsed."""
    latest = dedupe_latest(submissions, ["accession_number"])
    return latest.select(
        "accession_number",
        parse_sec_date(F.col("filing_date")).alias("filing_date"),
        parse_sec_date(F.col("period_of_report")).alias("period_of_report"),
        parse_sec_date(F.col("date_of_orig_sub")).alias("date_of_original_submission"),
        "document_type",
        "issuercik",
        "issuername",
        "issuertradingsymbol",
        "no_securities_owned",
    )


def relationship_role(relationship: Column) -> Column:
    """Role type from the relationship text by case-insensitive substring."""
    rel = F.lower(relationship)
    has_dir = rel.contains("director")
    has_off = rel.contains("officer")
    return (
        F.when(has_dir & has_off, F.lit("Director & Officer"))
        .when(has_dir, F.lit("Director"))
        .when(has_off, F.lit("Officer"))
        .when(rel.contains("10"), F.lit("10% Owner"))
        .otherwise(F.lit("Other"))
    )


def clean_relationship(relationship: Column) -> Column:
    """The relationship as stored, or ``Unknown`` if it is blank."""
    return F.when(strip_ws(relationship) != "", relationship).otherwise(F.lit("Unknown"))


def owner_roles(owners: DataFrame) -> DataFrame:
    """Every raw owner row with its relationship, role type and insider flag.

    ``TenPercentOwner`` has no ``10`` in it and so is classed ``Other``.
    """
    rel = clean_relationship(F.col("rptowner_relationship"))
    role = relationship_role(rel)
    return owners.select(
        "accession_number",
        "rptownercik",
        rel.alias("relationship"),
        role.alias("role_type"),
        F.when(role == "Other", F.lit(0)).otherwise(F.lit(1)).cast("long").alias("is_insider"),
    )


def executive_role(title: Column, relationship: Column) -> Column:
    """Executive role from the title, falling back to the relationship role."""
    t = F.upper(strip_ws(title))
    expr = None
    for label, pattern in EXECUTIVE_PATTERNS:
        cond = F.coalesce(t.rlike(pattern), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(relationship_role(clean_relationship(relationship)))


def executive_roles(owners: DataFrame) -> DataFrame:
    return owners.select(
        "accession_number",
        "rptownercik",
        executive_role(F.col("rptowner_title"), F.col("rptowner_relationship")).alias("exec_role"),
    )


def dim_company(constituents: DataFrame) -> DataFrame:
    """The constituent list cleaned: normalised symbol and CIK, trimmed names."""
    return (
        constituents.select(
            upper_trim(F.col("symbol")).alias("symbol_norm"),
            digits_to_long(F.col("cik")).alias("cik_int"),
            strip_ws(F.col("security")).alias("security"),
            strip_ws(F.col("gics_sector")).alias("gics_sector"),
            strip_ws(F.col("gics_sub_industry")).alias("gics_sub_industry"),
        )
        .filter(F.col("symbol_norm").isNotNull() & (F.col("symbol_norm") != ""))
        .distinct()
    )


def line_facts(lines: DataFrame, repeated: bool = True) -> DataFrame:
    """Distinct whole line rows projected to typed per-line measures.

    The whole-row ``distinct`` combines copies map-side and shuffles on the whole
    row, so neither a flood of copies nor a filing with very many lines lands in
    one task. The per-filing rollups that follow aggregate partially before their
    own shuffle on the accession, which then carries about one row per filing.
    Lines known to be distinct already (not ``repeated``) skip that shuffle.
    """
    keyed = lines.withColumn("__acc", strip_ws(F.col("accession_number")))
    distinct_rows = keyed.distinct() if repeated else keyed
    return distinct_rows.select(
        F.col("__acc").alias("accession_number"),
        upper_trim(F.col("trans_code")).alias("code"),
        F.col("trans_acquired_disp_cd").alias("flag"),
        parse_number(F.col("trans_shares")).alias("shares"),
        parse_number(F.col("trans_pricepershare")).alias("price"),
        parse_number(F.col("shrs_ownd_folwng_trans")).alias("shares_owned"),
        parse_number(F.col("valu_ownd_folwng_trans")).alias("value_owned"),
        F.coalesce(parse_sec_date(F.col("trans_date")), parse_sec_date(F.col("deemed_execution_date"))).alias(
            "line_date"
        ),
    )
