"""The filing fact and the analyst mart: one row per filing matched to a constituent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formledger.functions import digits_to_long, parse_sec_date, strip_ws, upper_trim
from formledger.operators.dedupe import dedupe_latest
from formledger.operators.dims import dim_company
from formledger.operators.rollups import line_rollup, mart_owner_rollup

# Columns of the published mart, in order.
MART_COLUMNS = [
    "accession_number",
    "symbol_norm",
    "issuer_gics_sector",
    "filing_date",
    "trans_date",
    "transaction_type",
    "line_count",
    "shares_acquired",
    "shares_disposed",
    "est_acquire_value",
    "est_dispose_value",
    "owner_count",
]


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions keyed on the trimmed accession, one row each (latest year first)."""
    trimmed = submissions.withColumn("accession_number", strip_ws(F.col("accession_number")))
    trimmed = trimmed.filter(F.col("accession_number").isNotNull() & (F.col("accession_number") != ""))
    return dedupe_latest(trimmed, ["accession_number"])


def filing_fact(submissions: DataFrame, lines: DataFrame, owners: DataFrame, repeated_lines: bool = True) -> DataFrame:
    """Left-join each filing to its line and owner rollups (aggregate first, then join)."""
    subs = latest_submissions(submissions).select(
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
    fact = subs.join(line_rollup(lines, repeated_lines), "accession_number", "left").join(
        mart_owner_rollup(owners), "accession_number", "left"
    )
    zero = F.lit(0.0)
    return fact.select(
        "accession_number",
        "filing_date",
        "period_of_report",
        "date_of_original_submission",
        F.coalesce("trade_date", "period_of_report", "filing_date").alias("trans_date"),
        "document_type",
        "issuercik",
        "issuername",
        "issuertradingsymbol",
        "no_securities_owned",
        F.col("types").alias("transaction_type"),
        F.coalesce("line_count", F.lit(0).cast("long")).alias("line_count"),
        F.coalesce("shares_acquired", zero).alias("shares_acquired"),
        F.coalesce("shares_disposed", zero).alias("shares_disposed"),
        F.coalesce("value_acquired", zero).alias("est_acquire_value"),
        F.coalesce("value_disposed", zero).alias("est_dispose_value"),
        F.coalesce("holdings_value_acquired", zero).alias("non_deriv_value_acquired"),
        F.coalesce("holdings_value_disposed", zero).alias("non_deriv_value_disposed"),
        F.coalesce("shares_owned", zero).alias("shares_owned"),
        F.coalesce("owner_count", F.lit(0).cast("long")).alias("owner_count"),
        "owner_ciks",
        "owner_names",
        "owner_titles",
        "owner_roles",
    )


def company_lookups(constituents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Constituent lookups made unique by symbol and by CIK (lowest symbol wins)."""
    companies = dim_company(constituents)
    by_symbol = companies.groupBy("symbol_norm").agg(F.min("gics_sector").alias("sector_by_symbol")).select(
        F.col("symbol_norm").alias("__sym"), F.lit(True).alias("__sym_hit"), "sector_by_symbol"
    )
    by_cik = (
        companies.filter(F.col("cik_int").isNotNull())
        .groupBy("cik_int")
        .agg(F.min(F.struct("symbol_norm", "gics_sector")).alias("m"))
        .select(
            F.col("cik_int").alias("__cik"),
            F.col("m.symbol_norm").alias("symbol_by_cik"),
            F.col("m.gics_sector").alias("sector_by_cik"),
        )
    )
    return by_symbol, by_cik


def match_universe(fact: DataFrame, constituents: DataFrame) -> DataFrame:
    """Keep filings whose issuer matches a constituent by symbol, else by numeric CIK.

    As one OR join Spark could only run this as a nested loop; two left equi-joins
    against lookups made unique per key give the same answer with hash joins. Spark
    broadcasts the lookups if they are below its size threshold.
    """
    by_symbol, by_cik = company_lookups(constituents)
    keyed = fact.withColumn("__sym", upper_trim(F.col("issuertradingsymbol"))).withColumn(
        "__cik", digits_to_long(F.col("issuercik"))
    )
    joined = keyed.join(by_symbol, "__sym", "left").join(by_cik, "__cik", "left")
    hit = F.coalesce(F.col("__sym_hit"), F.lit(False))
    matched = joined.filter(hit | F.col("symbol_by_cik").isNotNull()).select(
        *fact.columns,
        F.when(hit, F.col("__sym")).otherwise(F.col("symbol_by_cik")).alias("symbol_norm"),
        F.when(hit, F.col("sector_by_symbol")).otherwise(F.col("sector_by_cik")).alias("issuer_gics_sector"),
    )
    return matched.withColumn("trans_year", F.year("trans_date").cast("long"))


def build_mart(
    submissions: DataFrame, owners: DataFrame, lines: DataFrame, constituents: DataFrame, repeated_lines: bool = True
) -> DataFrame:
    """The analyst mart: every filing fact column plus ``symbol_norm``, sector and ``trans_year``.

    Pass ``repeated_lines=False`` for a line table without repeated rows, to save removing them."""
    return match_universe(filing_fact(submissions, lines, owners, repeated_lines), constituents)


def publish_columns(mart: DataFrame) -> DataFrame:
    return mart.select(*MART_COLUMNS)


def universe_owners(owners: DataFrame, mart: DataFrame) -> DataFrame:
    """Raw owner rows (duplicates kept) whose filing is in the mart."""
    accs = mart.select("accession_number")
    return owners.join(accs, strip_ws(owners["accession_number"]) == accs["accession_number"], "left_semi")
