"""Names and readers of the raw tables a job folder holds (one Parquet file each)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SUBMISSION = "form_submission"
OWNER = "form_owner"
LINE = "form_line"
INDEX_LINE = "index_line"
FILING_TEXT = "filing_text"
CONSTITUENT = "constituent"
TICKER_MAP = "ticker_map"
PRICE_BAR = "price_bar"
BULK_ARCHIVE = "bulk_archive"

FILING_TABLES = (SUBMISSION, OWNER, LINE)

# Column layouts of the raw tables. Filing fields stay text as delivered; only the
# archive year, index line numbers, ticker CIKs and bar volumes are integers.
SCHEMAS = {
    SUBMISSION: (
        "accession_number string, filing_date string, period_of_report string, date_of_orig_sub string, "
        "no_securities_owned string, not_subject_sec16 string, form3_holdings_reported string, "
        "form4_trans_reported string, document_type string, issuercik string, issuername string, "
        "issuertradingsymbol string, year bigint, cik string, source_file string"
    ),
    OWNER: (
        "accession_number string, rptownercik string, rptownername string, rptowner_relationship string, "
        "rptowner_title string, rptowner_txt string, rptowner_street1 string, rptowner_street2 string, "
        "rptowner_city string, rptowner_state string, rptowner_zipcode string, rptowner_state_desc string, "
        "file_number string, year bigint, is_director string, is_officer string, is_tenpercentowner string, "
        "is_other string"
    ),
    LINE: (
        "accession_number string, nonderiv_trans_sk string, security_title string, trans_date string, "
        "deemed_execution_date string, trans_form_type string, trans_code string, trans_acquired_disp_cd string, "
        "trans_shares string, trans_pricepershare string, shrs_ownd_folwng_trans string, "
        "valu_ownd_folwng_trans string, direct_indirect_ownership string, nature_of_ownership string, "
        "equity_swap_involved string, trans_timeliness string, year bigint"
    ),
    INDEX_LINE: "index_file string, line_no bigint, line string",
    FILING_TEXT: "file_name string, text string",
    CONSTITUENT: (
        "symbol string, security string, gics_sector string, gics_sub_industry string, "
        "headquarters_location string, date_added string, cik string, founded string"
    ),
    TICKER_MAP: "cik_str bigint, ticker string, title string",
    PRICE_BAR: (
        "symbol string, date date, open double, high double, low double, close double, volume bigint, "
        "loaded_at timestamp"
    ),
    BULK_ARCHIVE: "file_name string, content binary",
}


def columns(name: str) -> list[str]:
    """Column names of one raw table, in order."""
    return [field.split()[0] for field in SCHEMAS[name].split(", ")]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table under its pinned schema; column pruning and filters reach
    the Parquet scan, and no file footers are read to infer the schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(base, name))


@dataclass
class Raw:
    """Lazy handles on the raw tables of one folder."""

    spark: SparkSession
    base: str

    def __getattr__(self, name: str) -> DataFrame:
        aliases = {
            "submissions": SUBMISSION,
            "owners": OWNER,
            "lines": LINE,
            "index_lines": INDEX_LINE,
            "filings": FILING_TEXT,
            "constituents": CONSTITUENT,
            "tickers": TICKER_MAP,
            "bars": PRICE_BAR,
        }
        if name not in aliases:
            raise AttributeError(name)
        return read_table(self.spark, self.base, aliases[name])
