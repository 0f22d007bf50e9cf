"""Queries with non-default parameters: the sell side, no limit, later pages and explicit ranges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formledger.operators import analytics
from formledger.plans import filings, filings_sql
from tests.conftest import frames_equal


@pytest.mark.parametrize("side", ["buy", "sell"])
def test_all_clusters_of_each_side_match_sql(spark, mid_dir, side):
    got = filings.insider_clusters(spark, mid_dir, side=side, limit=None)
    sql = filings_sql.clusters_sql(side=side, limit=None) + (
        "SELECT symbol_norm, week, filings, insiders, first_trade, last_trade, value, shares, implied_price FROM clusters"
    )
    assert frames_equal(got, sql, mid_dir) > 0


def test_pages_follow_one_another(spark, mid_dir):
    size = 7
    pages = [filings.transactions_page(spark, mid_dir, page=p, size=size).collect() for p in (1, 2, 3)]
    rows = [r for page in pages for r in page]
    assert [r.row_num for r in rows] == list(range(1, 3 * size + 1))
    assert len({r.accession_number for r in rows}) == 3 * size
    assert len({r.total for r in rows}) == 1
    first_21 = filings.transactions_page(spark, mid_dir, page=1, size=3 * size).collect()
    assert [r.accession_number for r in first_21] == [r.accession_number for r in rows]
    keys = [(r.trans_date is None, r.trans_date) for r in rows]
    assert keys == sorted(keys)


def test_explicit_range_and_filters_narrow_the_page_total(spark, mid_dir):
    whole = filings.transactions_page(spark, mid_dir).first().total
    ranged = filings.transactions_page(spark, mid_dir, start="2024-01-01", end="2024-12-31")
    banded = filings.transactions_page(spark, mid_dir, start="2024-01-01", end="2024-12-31", min_value=100_000)
    r, b = ranged.first(), banded.first()
    assert whole > r.total > b.total > 0
    dates = ranged.agg(F.min("trans_date"), F.max("trans_date")).first()
    assert dates[0] >= dt.date(2024, 1, 1) and dates[1] <= dt.date(2024, 12, 31)


def test_explicit_date_range_keeps_only_trades_inside(spark, mid_dir):
    got = filings.filter_date_range(spark, mid_dir, start="2024-03-01", end="2024-03-31")
    mart = filings.filing_mart(spark, mid_dir)
    want = mart.filter(F.col("trans_date").between(dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    assert got.count() == want.count() > 0


def test_search_terms_split_into_tickers_and_names():
    assert analytics.parse_search("aapl") == (["AAPL"], [])
    assert analytics.parse_search("AAPL, apple inc") == (["AAPL"], ["APPLE INC"])
    # Several terms: a long plain word is a name fragment, a dotted one stays a ticker.
    assert analytics.parse_search("BRK.B; berkshire") == (["BRK.B"], ["BERKSHIRE"])
    assert analytics.parse_search("50%_off--x\nok co") == ([], ["OK CO"])
    assert analytics.parse_search("") == ([], [])
