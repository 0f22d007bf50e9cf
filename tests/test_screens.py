"""Filters, stored marts, backtests and price coverage on small made-up rows."""

import datetime as dt

import pytest

from formledger.plans import filings, prices, upkeep
from tests.filing_rows import filing, write_folder

SECTORS = {"AA": "Energy", "BB.A": "Materials", "CC": "Energy"}


def bar(symbol, date, close, loaded="2025-01-01 00:00:00"):
    return {"symbol": symbol, "date": dt.date.fromisoformat(date), "open": 1.0, "close": close, "volume": 1, "loaded_at": dt.datetime.fromisoformat(loaded)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    held = [
        filing("a1", "AA", "2024-01-02", owners=("1",), role="Officer"),
        filing("a2", "AA", "2024-01-03", owners=("2",), role="Director", price="100", issuername="Alpha Group plc"),
        filing("a3", "AA", "2024-01-04", owners=("3",), role="Director,Officer", filing_date="2024-01-31"),
        filing("b1", "BB.A", "2024-01-02", owners=("4", "5"), role="Officer"),
        filing("b2", "BB.A", "2024-01-02", owners=("4",), role="Officer", code="S"),
        filing("b3", "BB.A", "2024-01-05", owners=("6",), role="Officer", filing_date=""),
        filing("c1", "CC", "2023-06-05", owners=("7",), code="S"),
    ]
    bars = [
        bar("AA", "2024-01-31", 9.0), bar("AA", "2024-02-01", 10.0), bar("AA", "2024-03-01", 11.0), bar("AA", "2024-03-04", 99.0),
        bar("AA", "2024-03-04", None, "2025-01-02 00:00:00"), bar("AA", "2024-05-02", 5.0), bar("BB-A", "2024-02-01", 2.0),
        bar("BB-A", "2024-03-01", 3.0), bar("XX", "2024-02-01", 1.0), bar("XX", "2024-03-01", 100.0), bar("XX", "2024-06-03", 1.0),
    ]
    return write_folder(spark, str(tmp_path_factory.mktemp("raw")), held, SECTORS, price_bar=bars)


@pytest.fixture(scope="module")
def stored(spark, folder, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("mart"))
    upkeep.build_filing_mart(spark, folder, target)
    return target


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, "c1 a1 b1 b2 a2 a3 b3"),
        ({"sectors": ["energy", "Utilities"]}, "c1 a1 a2 a3"),
        ({"sectors": ["Energy", "Materials"], "roles": ["officer"]}, "a1 b1 b2 a3 b3"),
        ({"roles": ["10%"]}, ""),
        ({"search": "CC; group plc"}, "c1 a2"),
        ({"search": "owner 4"}, "b1 b2"),
        ({"min_value": 21, "start": "2024-01-01"}, "a2"),
        ({"max_value": 1000, "end": "2024-01-02", "roles": ["Officer"], "sectors": ["Materials"], "search": "bb.a"}, "b1 b2"),
    ],
)
def test_each_filter_of_the_page(spark, folder, stored, filters, expected):
    for source in (None, stored):
        rows = filings.transactions_page(spark, folder, **filters, stored=source).collect()
        assert [r.accession_number for r in rows] == expected.split()
        assert {r.total for r in rows} <= {len(rows)}


def test_clusters_form_among_the_filings_that_pass(spark, folder, stored):
    def screen(**filters):
        rows = prices.screen_clusters(spark, folder, **filters).collect()
        assert sorted(rows) == sorted(prices.screen_clusters(spark, folder, **filters, stored=stored).collect())
        return {r.symbol_norm: (r.filings, r.insiders, r.value, str(r.last_filing), r.last_close) for r in rows}

    assert screen() == {"AA": (2, 2, 40.0, "2024-01-31", 5.0), "BB.A": (2, 3, 40.0, "2024-01-02", 3.0)}
    assert screen(roles=())["AA"] == (3, 3, 1040.0, "2024-01-31", 5.0)
    assert screen(sectors=["Materials"]).keys() == {"BB.A"} and screen(below_cost=True) == {}
    assert screen(min_value=41, roles=()).keys() == {"AA"} and screen(side="sell") == {} and screen(start="2024-01-05") == {}


def test_stored_and_rebuilt_mart_agree(spark, folder, stored):
    for query in (filings.insider_clusters, filings.market_summary, filings.top_transactions, filings.sector_flows, filings.search_filings, filings.filter_date_range):
        assert sorted(map(str, query(spark, folder, stored=stored).collect())) == sorted(map(str, query(spark, folder).collect()))


def test_backtest_dates_and_benchmark(spark, folder, tmp_path):
    found = {(r.symbol_norm, r.months): r for r in prices.cluster_backtest(spark, folder, str(tmp_path)).collect()}
    assert len(found) == 6
    one = found["AA", 1]  # public on 31 January, so bought on 1 February; XX is no constituent
    assert (str(one.entry_date), str(one.exit_date)) == ("2024-02-01", "2024-03-01")
    assert one.return_pct == pytest.approx(10) and one.benchmark_pct == pytest.approx((10 + 50) / 2)
    three = found["AA", 3]  # 4 March has no close in its latest version
    assert str(three.exit_date) == "2024-05-02" and three.return_pct == pytest.approx(-50) == three.benchmark_pct
    assert found["AA", 6].exit_date is None and found["AA", 6].return_pct is None
    late = found["BB.A", 1]  # public before its first bar
    assert str(late.entry_date) == "2024-02-01" and late.return_pct == pytest.approx(50)
    summary = {r.months: (r.clusters, r.beat_pct) for r in prices.tables.read_stored(spark, f"{tmp_path}/summary").collect()}
    assert summary == {1: (2, 50.0), 3: (1, 0.0), 6: (0, None)}


def test_price_coverage(spark, folder):
    found = {r.symbol: tuple(r)[3:] for r in prices.price_coverage(spark, folder).collect()}
    # Trading days: 31 January, 1 February, 1 and 4 March, 2 May, 3 June.
    assert found == {"AA": (5, 0, 1, 1, 1), "BB.A": (2, 0, 3, 0, 0), "CC": (0, None, None, None, None)}


def document(sales, footnotes, remarks=""):
    rows = "".join(
        f"<nonDerivativeTransaction><transactionCoding><transactionCode>{code}</transactionCode></transactionCoding><transactionAmounts>"
        f"<transactionShares><value>{shares}</value></transactionShares><transactionPricePerShare>{price}</transactionPricePerShare></transactionAmounts></nonDerivativeTransaction>"
        for code, shares, price in sales
    )
    notes = "".join(f'<footnote id="F{i}">{text}</footnote>' for i, text in enumerate(footnotes))
    return (
        f"<TEXT><XML><ownershipDocument><issuer><issuerTradingSymbol> aa </issuerTradingSymbol></issuer><nonDerivativeTable>{rows}</nonDerivativeTable>"
        f"<footnotes>{notes}</footnotes><remarks>{remarks}</remarks></ownershipDocument></XML></TEXT>"
    )


def test_a_failed_check_can_fail_the_report(spark, folder):
    assert {r.status for r in upkeep.quality_report(spark, folder, fail_on_error=True).collect()} == {"pass"}
    bad = write_folder(spark, f"{folder}/bad", [filing("a", "AA", "2024-01-02", shares="-5")], {})
    assert [r.failures for r in upkeep.quality_report(spark, bad).collect() if r.status == "fail"] == [1]
    with pytest.raises(RuntimeError, match="line_shares_non_negative=1"):
        upkeep.quality_report(spark, bad, fail_on_error=True)
