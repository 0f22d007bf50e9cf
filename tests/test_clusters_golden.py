"""A hand-built set of filings with known clusters, summaries and breakdowns."""

import datetime as dt

import pytest

from formledger.operators import analytics, trades
from formledger.operators.mart import build_mart

SUB = ("accession_number string, filing_date string, period_of_report string, date_of_orig_sub string, "
       "no_securities_owned string, document_type string, issuercik string, issuername string, "
       "issuertradingsymbol string, year bigint")
OWN = "accession_number string, rptownercik string, rptownername string, rptowner_relationship string, rptowner_title string"
LINE = ("accession_number string, nonderiv_trans_sk string, trans_date string, deemed_execution_date string, "
        "trans_code string, trans_acquired_disp_cd string, trans_shares string, trans_pricepershare string, "
        "shrs_ownd_folwng_trans string, valu_ownd_folwng_trans string")
CONST = "symbol string, security string, gics_sector string, gics_sub_industry string, cik string"


@pytest.fixture(scope="module")
def tables(spark):
    # January 2024; the 1st is a Monday. f1's submission is loaded twice (an older archive copy).
    subs = [
        ("f1", "03-JAN-2024", "02-JAN-2024", "", "", "4", "100", "Acme", "AAA", 2024),
        ("f1", "03-JAN-2024", "02-JAN-2024", "", "", "4", "100", "ACME", "AAA", 2023),
        ("f2", "08-JAN-2024", "07-JAN-2024", "", "", "4", "100", "Acme", "AAA", 2024),
        ("f3", "09-JAN-2024", "08-JAN-2024", "", "", "4", "100", "Acme", "AAA", 2024),
        ("f4", "04-JAN-2024", "03-JAN-2024", "", "", "4", "200", "Bee", "BBB.B", 2024),
        ("f5", "05-JAN-2024", "04-JAN-2024", "", "", "4", "200", "Bee", "BBB.B", 2024),
        ("f6", "06-JAN-2024", "05-JAN-2024", "", "", "4", "0000000200", "Bee", "OLD", 2024),
        ("f7", "03-JAN-2024", "02-JAN-2024", "", "", "4", "999", "Zed", "ZZZ", 2024),
    ]
    owners = [
        ("f1", "1", "Owner One", "Officer", "CEO"),
        ("f2", "2", "Owner Two", "Director", ""),
        ("f2", "3", "Owner Three", "Officer", "CFO"),
        ("f3", "1", "Owner One", "Officer", "CEO"),
        ("f4", "4", "Owner Four", "Officer", ""),
        ("f5", "4", "Owner Four", "Officer", ""),
        ("f6", "5", "Owner Five", "Director", ""),
        ("f7", "6", "Owner Six", "Director", ""),
    ]
    lines = [
        ("f1", "1", "2024-01-02", "", "P", "A", "100", "10", "1100", ""),
        ("f1", "2", "2024-01-02", "", "A", "A", "500", "0", "1600", ""),
        ("f2", "1", "2024-01-07", "", "P", "A", "200", "13", "200", ""),
        ("f3", "1", "2024-01-08", "", "P", "A", "50", "12", "1650", ""),
        ("f4", "1", "2024-01-03", "", "S", "D", "10", "50", "90", ""),
        ("f5", "1", "2024-01-04", "", "S", "D", "20", "50", "70", ""),
        ("f7", "1", "2024-01-02", "", "P", "A", "1", "1", "1", ""),
    ]
    const = [("AAA", "Acme", "Industrials", "Machinery", "100"), ("BBB.A", "Bee", "Energy", "Oil", "200"),
             ("BBB.B", "Bee", "Energy", "Oil", "200")]
    s = spark.createDataFrame(subs, SUB)
    o = spark.createDataFrame(owners, OWN)
    ln = spark.createDataFrame(lines, LINE)
    c = spark.createDataFrame(const, CONST)
    return build_mart(s, o, ln, c).cache(), o


def test_mart_membership_and_matching(tables):
    mart, _ = tables
    rows = {r["accession_number"]: r for r in mart.collect()}
    assert sorted(rows) == ["f1", "f2", "f3", "f4", "f5", "f6"]
    assert rows["f4"]["symbol_norm"] == "BBB.B"  # symbol match beats the CIK match
    assert rows["f6"]["symbol_norm"] == "BBB.A"  # CIK match, lowest symbol
    assert rows["f6"]["trans_date"] == dt.date(2024, 1, 5)  # falls back to the report period
    assert rows["f6"]["transaction_type"] is None and rows["f6"]["est_acquire_value"] == 0
    assert rows["f1"]["est_acquire_value"] == 1000  # the grant line is not open-market


def test_buy_cluster(tables):
    mart, owners = tables
    got = analytics.insider_clusters(mart, owners, "buy").collect()
    assert len(got) == 1
    c = got[0]
    assert (c.symbol_norm, c.week, c.filings, c.insiders) == ("AAA", dt.date(2024, 1, 1), 2, 3)
    assert (c.value, c.shares, c.implied_price) == (3600.0, 300.0, 12.0)
    assert analytics.insider_clusters(mart, owners, "sell").count() == 0


def test_breakdown_repeats_filing_amount(tables):
    mart, owners = tables
    rows = analytics.cluster_breakdown(mart, owners, "buy", "aaa ", "2024-01-01").collect()
    assert sorted(r.amount for r in rows) == [1000.0, 2600.0, 2600.0]


def test_summary_and_page_total(tables):
    mart, _ = tables
    s = {r.side: r for r in analytics.market_summary(mart).collect()}
    assert s["buy"].value_m == round(4200 / 1e6, 2) and s["buy"].companies == 1
    assert s["sell"].companies == 1
    page = analytics.transactions_page(mart).collect()
    assert page[0].total == 5 and [r.row_num for r in page] == [1, 2, 3, 4, 5]


def test_cluster_return_below_cost(spark, tables):
    mart, owners = tables
    clusters = analytics.insider_clusters(mart, owners, "buy", limit=None)
    bars = spark.createDataFrame(
        [("AAA", dt.date(2024, 2, 1), 9.0, 9.0, 9.0, 9.0, 10, dt.datetime(2024, 2, 1, 22))],
        "symbol string, date date, open double, high double, low double, close double, volume bigint, loaded_at timestamp",
    )
    r = trades.cluster_returns(clusters, bars).first()
    assert r.return_pct == pytest.approx(-25.0) and r.below_cost is True
