"""Filing jobs: the mart and the analyst queries over it.

Each function reads the raw tables of ``base`` (one Parquet file per table),
builds the mart lazily and returns the query's result. Defaults cover the whole
table: no date bounds unless a caller passes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger import catalog
from formledger.operators import analytics, dims, directory, rollups, trades
from formledger.operators.mart import build_mart, publish_columns, universe_owners
from formledger.sources import tables

# The day the dashboard-style queries are evaluated on when no ``as_of`` is given:
# the first day after the covered filing history.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def mart(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """The mart: built from the raw tables of ``base``, or read from the folder ``stored`` that
    ``build_filing_mart`` wrote to. A stored mart reads only the trade years that a query needs."""
    if stored is not None:
        return tables.read_stored(spark, f"{stored}/mart")
    raw = catalog.Raw(spark, base)
    return build_mart(raw.submissions, raw.owners, raw.lines, raw.constituents)


def owners(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Owner rows: all of ``base``, or those of the filings in a ``stored`` mart."""
    return catalog.read_table(spark, base, catalog.OWNER) if stored is None else tables.read_stored(spark, f"{stored}/mart_owners")


def filing_mart(spark: SparkSession, base: str) -> DataFrame:
    """The mart's published columns, one row per matched filing."""
    return publish_columns(mart(spark, base))


def insider_clusters(
    spark: SparkSession,
    base: str,
    side: str = "buy",
    start=None,
    end=None,
    min_filings: int = 2,
    limit: int | None = 50,
    stored: str | None = None,
) -> DataFrame:
    m, o = mart(spark, base, stored), owners(spark, base, stored)
    out = analytics.insider_clusters(m, o, side, start, end, min_filings, limit)
    return out.drop("last_filing")


def cluster_breakdown(spark: SparkSession, base: str, side: str = "buy", ticker: str | None = None, week=None) -> DataFrame:
    """Breakdown of one cluster; by default the top buy cluster of the whole history."""
    m = mart(spark, base)
    o = owners(spark, base)
    if ticker is None or week is None:
        # Resolve the default cluster inside the plan: join its key (one row) instead of collecting it.
        top = analytics.insider_clusters(m, o, side, limit=1).select("symbol_norm", "week")
        slice_ = analytics.side_filings(m, side).withColumn("week", F.trunc("trans_date", "week")).join(
            F.broadcast(top), ["symbol_norm", "week"], "left_semi"
        )
        return analytics.breakdown_rows(slice_, o, side)
    return analytics.cluster_breakdown(m, o, side, ticker, week)


def market_summary(spark: SparkSession, base: str, start=None, end=None, stored: str | None = None) -> DataFrame:
    return analytics.market_summary(mart(spark, base, stored), start, end)


def top_transactions(spark: SparkSession, base: str, start=None, end=None, k: int = 3, stored: str | None = None) -> DataFrame:
    return analytics.top_transactions(mart(spark, base, stored), start, end, k)


def transactions_page(
    spark: SparkSession,
    base: str,
    start=None,
    end=None,
    sectors=(),
    roles=(),
    search: str | None = None,
    min_value=None,
    max_value=None,
    page: int = 1,
    size: int = 25,
    stored: str | None = None,
) -> DataFrame:
    """One page of the filings that pass all filters, with their number; an unset filter keeps everything."""
    found = analytics.filter_filings(mart(spark, base, stored), owners(spark, base, stored), sectors, roles, search)
    return analytics.transactions_page(found, start, end, min_value, max_value, page, size)


def sector_flows(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """What insiders buy and sell in each sector, month by month."""
    return analytics.sector_flows(mart(spark, base, stored))


# A search mixing one ticker term and one name fragment.
DEFAULT_SEARCH = "DIF; group plc"


def search_filings(spark: SparkSession, base: str, search: str | None = DEFAULT_SEARCH, stored: str | None = None) -> DataFrame:
    return analytics.search_filings(mart(spark, base, stored), owners(spark, base, stored), search).select(
        "accession_number", "symbol_norm"
    )


def insider_directory(spark: SparkSession, base: str) -> DataFrame:
    return analytics.insider_directory(mart(spark, base), owners(spark, base))


def distinct_tickers(spark: SparkSession, base: str) -> DataFrame:
    return analytics.distinct_tickers(mart(spark, base))


def distinct_owners(spark: SparkSession, base: str) -> DataFrame:
    return analytics.distinct_owners(owners(spark, base))


def dim_submission(spark: SparkSession, base: str) -> DataFrame:
    return dims.dim_submission(catalog.read_table(spark, base, catalog.SUBMISSION)).drop("no_securities_owned")


def owner_roles(spark: SparkSession, base: str) -> DataFrame:
    return dims.owner_roles(owners(spark, base))


def executive_roles(spark: SparkSession, base: str) -> DataFrame:
    return dims.executive_roles(owners(spark, base))


def filing_trade_totals(spark: SparkSession, base: str) -> DataFrame:
    return rollups.filing_trade_totals(catalog.read_table(spark, base, catalog.LINE))


def filing_trade_date(spark: SparkSession, base: str) -> DataFrame:
    return rollups.filing_trade_date(catalog.read_table(spark, base, catalog.LINE))


def filing_trade_types(spark: SparkSession, base: str) -> DataFrame:
    return rollups.filing_trade_types(catalog.read_table(spark, base, catalog.LINE))


def filing_owner_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rollups.filing_owner_rollup(owners(spark, base))


def universe_owner_rows(spark: SparkSession, base: str) -> DataFrame:
    return universe_owners(owners(spark, base), mart(spark, base)).select(
        "accession_number", "rptownercik", "rptownername", "rptowner_relationship", "rptowner_title"
    )


# Default sector and role filters: one GICS sector and the officer role, which
# also matches "Director & Officer".
DEFAULT_SECTORS = ("Information Technology",)
DEFAULT_ROLES = ("Officer",)


def filter_sector_role(spark: SparkSession, base: str, sectors=DEFAULT_SECTORS, roles=DEFAULT_ROLES) -> DataFrame:
    return analytics.filter_sector_role(mart(spark, base), owners(spark, base), sectors, roles).select(
        "accession_number"
    )


def filter_date_range(spark: SparkSession, base: str, start=None, end=None, as_of=DEFAULT_AS_OF, stored: str | None = None) -> DataFrame:
    return analytics.filter_date_range(mart(spark, base, stored), start, end, as_of).select("accession_number", "trans_date")


def size_tiers(spark: SparkSession, base: str) -> DataFrame:
    return analytics.size_tiers(mart(spark, base))


def transaction_metrics(spark: SparkSession, base: str) -> DataFrame:
    return analytics.transaction_metrics(mart(spark, base))


def annotate_clusters(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, limit: int | None = None) -> DataFrame:
    """Annotate every buy cluster, or only the ``limit`` largest by value."""
    m = mart(spark, base)
    o = owners(spark, base)
    clusters = analytics.insider_clusters(m, o, "buy", limit=limit)
    return analytics.annotate_clusters(clusters, m, o, "buy", as_of)


def rank_transactions(spark: SparkSession, base: str, key: str = "value", direction: str = "desc") -> DataFrame:
    return analytics.rank_transactions(mart(spark, base), key, direction)


# Default directory search text: a word common in company and fund names.
DEFAULT_DIRECTORY_SEARCH = "group"


def search_directory(
    spark: SparkSession, base: str, text: str | None = DEFAULT_DIRECTORY_SEARCH, limit: int | None = None
) -> DataFrame:
    """Stocks and insiders that the text names; the whole directory is searched."""
    stocks = trades.stock_directory(
        catalog.read_table(spark, base, catalog.CONSTITUENT), catalog.read_table(spark, base, catalog.PRICE_BAR)
    )
    insiders = analytics.insider_directory(mart(spark, base), owners(spark, base), cap=None)
    return directory.search_directory(directory.combined_directory(stocks, insiders), text, limit)
