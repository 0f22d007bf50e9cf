"""Maintenance, quality and cleaning jobs over the raw filing tables.

Jobs that write take a ``target`` folder; by default each run gets a fresh
folder inside the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger import catalog
from formledger.functions import clean_text, digits_to_long, normalize_flag, parse_sec_date, upper_trim
from formledger.operators import dims, lines, quality, upkeep
from formledger.operators.mart import MART_COLUMNS, build_mart, filing_fact, universe_owners
from formledger.session import work_dir
from formledger.sources import bulk, tables

DEFAULT_PURGE_YEAR = 2023
DEFAULT_AUDIT_RANGE = (dt.date(2023, 1, 1), dt.date(2025, 12, 31))
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _raw(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: catalog.read_table(spark, base, name) for name in catalog.FILING_TABLES}


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    checks = [
        ("form_submission.accession_number", raw[catalog.SUBMISSION], "accession_number"),
        ("form_owner.rptownercik", raw[catalog.OWNER], "rptownercik"),
        ("form_line.nonderiv_trans_sk", raw[catalog.LINE], "nonderiv_trans_sk"),
    ]
    parts = [quality.null_counts(df, {name: col}) for name, df, col in checks]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("check", F.col("failures").alias("violations"))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique(catalog.read_table(spark, base, catalog.SUBMISSION), "accession_number")


def check_non_negative(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_non_negative(
        catalog.read_table(spark, base, catalog.LINE),
        ["trans_shares", "trans_pricepershare"],
        ["accession_number", "nonderiv_trans_sk"],
    )


def quality_report(spark: SparkSession, base: str, fail_on_error: bool = False) -> DataFrame:
    """The configured checks with status and failure count; optionally raise on failure."""
    raw = _raw(spark, base)
    subs, owners, line_rows = raw[catalog.SUBMISSION], raw[catalog.OWNER], raw[catalog.LINE]
    dim = dims.dim_submission(subs)
    fact = filing_fact(subs, line_rows, owners)
    parts = [
        quality.null_counts(subs, {"sub_acc_not_null": "accession_number"}),
        quality.null_counts(owners, {"owner_cik_not_null": "rptownercik"}),
        quality.null_counts(line_rows, {"line_key_not_null": "nonderiv_trans_sk"}),
        quality.negative_counts(
            line_rows, {"line_shares_non_negative": "trans_shares", "line_price_non_negative": "trans_pricepershare"}
        ),
        quality.duplicate_count(dim, "accession_number", "dim_acc_unique"),
        quality.duplicate_count(fact, "accession_number", "fact_acc_unique"),
    ]
    report = quality.report(parts)
    return quality.enforce(report) if fail_on_error else report


def dedupe_latest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rewrite each raw filing table with one row per key (latest year first); rows kept per table."""
    target = target or work_dir(spark, "dedupe_latest")
    parts = []
    for name, keys in upkeep.FILING_KEYS.items():
        kept = dims.dedupe_latest(catalog.read_table(spark, base, name), keys)
        written = tables.rewrite_table(kept, f"{target}/{name}")
        parts.append(written.agg(F.count(F.lit(1)).cast("long").alias("rows_kept")).select(F.lit(name).alias("table"), "rows_kept"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_bulk(spark: SparkSession, bulk: dict[str, DataFrame], target: str) -> DataFrame:
    """Load archive rows into the raw tables under ``target``: one row per key, latest
    archive year first, NULL keys rejected. Existing rows at ``target`` take part in
    the de-duplication, so rerunning a load changes nothing. The counts are those of this
    load's own rows, whatever the target held before."""
    parts = []
    for name, keys in upkeep.FILING_KEYS.items():
        rows_in = bulk[name]
        path = f"{target}/{name}"
        existing = tables.read_or_none(spark, path)
        combined = rows_in if existing is None else existing.unionByName(rows_in.select(*existing.columns))
        kept, _rejected = upkeep.keyed_dedupe(combined, keys)
        tables.rewrite_table(kept, path)
        parts.append(upkeep.load_counts(name, rows_in, upkeep.keyed_dedupe(rows_in, keys)[0]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_bulk_filings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the archive rows (those stamped with a ``year``) of the three raw tables."""
    target = target or work_dir(spark, "load_bulk_filings")
    bulk = {name: catalog.read_table(spark, base, name).filter(F.col("year").isNotNull()) for name in upkeep.FILING_KEYS}
    return load_bulk(spark, bulk, target)


def purge_preview(spark: SparkSession, base: str, year: int = DEFAULT_PURGE_YEAR) -> DataFrame:
    return upkeep.purge_counts(_raw(spark, base), year).select("table", F.col("rows_deleted").alias("rows"))


def purge_filing_year(
    spark: SparkSession, base: str, year: int = DEFAULT_PURGE_YEAR, dry_run: bool = True, target: str | None = None
) -> DataFrame:
    """Counts of a purge of one filing year; unless ``dry_run``, rewrite the tables at
    ``target`` (lines, then owners, then submissions) without the purged filings."""
    raw = _raw(spark, base) if target is None else {n: tables.read_stored(spark, f"{target}/{n}") for n in upkeep.FILING_KEYS}
    counts = upkeep.purge_counts(raw, year)
    if dry_run:
        return counts
    if target is None:
        raise ValueError("a purge that writes needs the target folder holding the raw tables")
    counts = counts.checkpoint(eager=True)
    doomed = upkeep.filing_year_accessions(raw[catalog.SUBMISSION], year).checkpoint(eager=True)
    for name in ("form_line", "form_owner", "form_submission"):
        tables.rewrite_table(upkeep.purged(raw[name], doomed), f"{target}/{name}")
    return counts


def load_audit(spark: SparkSession, base: str, start=DEFAULT_AUDIT_RANGE[0], end=DEFAULT_AUDIT_RANGE[1]) -> DataFrame:
    raw = _raw(spark, base)
    return upkeep.load_audit(raw[catalog.SUBMISSION], raw[catalog.OWNER], raw[catalog.LINE], start, end)


def next_load_window(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return upkeep.next_load_window(
        catalog.read_table(spark, base, catalog.SUBMISSION), catalog.read_table(spark, base, catalog.PRICE_BAR), as_of
    )


def table_freshness(spark: SparkSession, base: str) -> DataFrame:
    names = [catalog.SUBMISSION, catalog.OWNER, catalog.LINE, catalog.PRICE_BAR]
    return upkeep.table_freshness({n: catalog.read_table(spark, base, n) for n in names})


def accession_alignment(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return upkeep.accession_alignment(raw[catalog.SUBMISSION], raw[catalog.OWNER], raw[catalog.LINE])


def write_mart(spark: SparkSession, submissions: DataFrame, owners: DataFrame, line_rows: DataFrame, constituents: DataFrame, target: str, repeated_lines: bool = True) -> DataFrame:
    """Replace the mart at ``target`` (by trade year, sorted by date and symbol) and its owner
    rows, run the mart checks, and return the written mart with all its columns.

    A year without filings has no folder left."""
    mart = build_mart(submissions, owners, line_rows, constituents, repeated_lines)
    # Unlike ranges, which are found by computing the mart once more, this needs no sample. Spark splits large years.
    by_year = mart.hint("rebalance", "trans_year")
    written = tables.rewrite_table(by_year, f"{target}/mart", ["trans_year"], ["trans_date", "symbol_norm"])
    mart_owners = tables.rewrite_table(universe_owners(owners, written), f"{target}/mart_owners")
    report = quality.report(
        [
            quality.null_counts(written, {"mart_acc_not_null": "accession_number"}),
            quality.duplicate_count(written, "accession_number", "mart_acc_unique"),
            quality.null_counts(mart_owners, {"mart_owner_cik_not_null": "rptownercik"}),
        ]
    )
    quality.enforce(report)
    return written


def build_filing_mart(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Build the mart from the raw tables, store it at ``target`` and return its published columns."""
    raw = catalog.Raw(spark, base)
    target = target or work_dir(spark, "filing_mart")
    return write_mart(spark, raw.submissions, raw.owners, raw.lines, raw.constituents, target).select(*MART_COLUMNS)


def stage_archives(spark: SparkSession, archives: DataFrame, target: str) -> dict[str, DataFrame]:
    """The rows of landed archives by raw table, with all the columns that the table has.

    Archives are unzipped once, to a table at ``target`` that the three results read.
    Extracts that an archive lacks are logged as warnings."""
    lines = bulk.archive_lines(archives)
    lines = tables.rewrite_table(lines, f"{target}/archive_lines", ["extract"])
    bulk.warn_of_absent_extracts(lines)
    found = {}
    for name, extract in bulk.EXTRACTS.items():
        names = [c for c in catalog.columns(name) if c != "year"]
        rows = bulk.table_rows(lines.where((F.col("extract") == extract) & F.col("header").isNotNull()), names)
        found[name] = bulk.with_archive_year(rows).select(*catalog.columns(name))
    return found


# Columns of the archives' combined listing, after the extract and the year.
ARCHIVE_COLUMNS = [
    "accession_number", "filing_date", "period_of_report", "document_type", "issuercik", "issuername",
    "issuertradingsymbol", "rptownercik", "rptownername", "rptowner_relationship", "rptowner_title",
    "nonderiv_trans_sk", "trans_date", "trans_code", "trans_acquired_disp_cd", "trans_shares", "trans_pricepershare",
    "shrs_ownd_folwng_trans",
]


def read_bulk_archives(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the rows of all landed archives to three raw tables at ``target``, and list them together.

    Repeated rows are kept. The tables hold every column; the listing has the main ones."""
    target = target or work_dir(spark, "bulk_archives")
    parts = []
    for name, rows in stage_archives(spark, catalog.read_table(spark, base, catalog.BULK_ARCHIVE), target).items():
        written = tables.rewrite_table(rows, f"{target}/{name}")
        listed = [F.col(c) if c in written.columns else F.lit(None).cast("string").alias(c) for c in ARCHIVE_COLUMNS]
        parts.append(written.select(F.lit(bulk.EXTRACTS[name]).alias("extract"), "year", *listed))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def backfill_mart(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Add all landed archives to the raw filing tables stored at ``target``, then rebuild the mart there.

    A target without raw tables begins with those of ``base``. Each submission keeps the row of
    its latest archive year; owners and lines are kept once however often they were loaded. So
    loading the same archives again changes nothing, and a load that stopped can be repeated:
    every table is either the old one or the new one."""
    target = target or work_dir(spark, "backfill_mart")
    stored = {}
    for name, landed in stage_archives(spark, catalog.read_table(spark, base, catalog.BULK_ARCHIVE), target).items():
        before = tables.read_or_none(spark, f"{target}/{name}")
        if before is None:
            before = catalog.read_table(spark, base, name)
        rows = before.unionByName(landed)
        kept = dims.dedupe_latest(rows, upkeep.FILING_KEYS[name]) if name == catalog.SUBMISSION else rows.distinct()
        stored[name] = tables.rewrite_table(kept, f"{target}/{name}")
    constituents = catalog.read_table(spark, base, catalog.CONSTITUENT)
    mart = write_mart(spark, *(stored[n] for n in catalog.FILING_TABLES), constituents, target, repeated_lines=False)
    return mart.select(*MART_COLUMNS)


def read_constituents(spark: SparkSession, base: str) -> DataFrame:
    out = dims.dim_company(catalog.read_table(spark, base, catalog.CONSTITUENT))
    if out.isEmpty():
        raise ValueError("the constituent list has no rows with a symbol")
    return out


def company_tickers(spark: SparkSession, base: str) -> DataFrame:
    t = catalog.read_table(spark, base, catalog.TICKER_MAP)
    return t.select("cik_str", upper_trim(F.col("ticker")).alias("ticker"), "title")


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each different date text and the date that it means; missing text has a row as well."""
    subs = catalog.read_table(spark, base, catalog.SUBMISSION)
    line_rows = catalog.read_table(spark, base, catalog.LINE)
    submitted = subs.select(F.explode(F.array("filing_date", "period_of_report", "date_of_orig_sub")).alias("raw"))
    texts = submitted.unionByName(line_rows.select(F.col("trans_date").alias("raw"))).distinct()
    return texts.select("raw", parse_sec_date(F.col("raw")).alias("parsed"))


def normalize_identifiers(spark: SparkSession, base: str) -> DataFrame:
    subs = catalog.read_table(spark, base, catalog.SUBMISSION)
    pairs = subs.select("issuertradingsymbol", "issuercik").distinct()
    return pairs.select(
        "issuertradingsymbol",
        "issuercik",
        upper_trim(F.col("issuertradingsymbol")).alias("symbol_norm"),
        digits_to_long(F.col("issuercik")).alias("cik_int"),
    )


def normalize_flags(spark: SparkSession, base: str) -> DataFrame:
    owners = catalog.read_table(spark, base, catalog.OWNER)
    keys = ["is_director", "is_officer", "is_tenpercentowner", "is_other", "rptownername"]
    return owners.select(*keys).distinct().select(
        *keys,
        normalize_flag(F.col("is_director")).alias("director"),
        normalize_flag(F.col("is_officer")).alias("officer"),
        normalize_flag(F.col("is_tenpercentowner")).alias("ten_percent"),
        normalize_flag(F.col("is_other")).alias("other"),
        clean_text(F.col("rptownername")).alias("name_clean"),
    )


def _lines_with_issuer(spark: SparkSession, base: str) -> DataFrame:
    return lines.lines_with_issuer(catalog.read_table(spark, base, catalog.LINE), catalog.read_table(spark, base, catalog.SUBMISSION))


def lines_with_issuer(spark: SparkSession, base: str) -> DataFrame:
    return _lines_with_issuer(spark, base)


def acquired_disposed_counts(spark: SparkSession, base: str) -> DataFrame:
    return lines.acquired_disposed_counts(_lines_with_issuer(spark, base))


def issuer_value_pivot(spark: SparkSession, base: str) -> DataFrame:
    return lines.issuer_value_pivot(_lines_with_issuer(spark, base))


def top_issuers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return lines.top_issuers(lines.issuer_value_pivot(_lines_with_issuer(spark, base)), k)
