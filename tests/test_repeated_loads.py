"""Loads that stop halfway or run again, and rules that small made-up rows show best."""

import pytest

from formledger import catalog
from formledger.operators import analytics, dims, directory
from formledger.plans import upkeep
from formledger.sources import tables
from formledger.sources.reference_files import panel_price_bars, staged_price_bars
from formledger.streaming.mart import stream_mart_refresh


def test_a_second_bulk_load_counts_its_own_rows(spark, small_dir, tmp_path):
    first, second = (upkeep.load_bulk_filings(spark, small_dir, str(tmp_path / "raw")).collect() for _ in range(2))
    assert sorted(first) == sorted(second) and all(r["duplicates_dropped"] >= 0 for r in second)


def test_changed_constituents_rebuild_the_mart_without_new_rows(spark, small_dir, tmp_path):
    landing = {n: catalog.table_path(small_dir, n) for n in catalog.FILING_TABLES}
    for n in landing:
        catalog.read_table(spark, small_dir, n).write.parquet(f"{tmp_path}/landing/{n}")
        landing[n] = f"{tmp_path}/landing/{n}"
    constituents = catalog.read_table(spark, small_dir, catalog.CONSTITUENT)
    before = stream_mart_refresh(spark, landing, constituents, f"{tmp_path}/t", f"{tmp_path}/c").groupBy("symbol_norm").count().collect()
    gone = max(before, key=lambda r: r["count"])["symbol_norm"]
    cik = [r["cik"] for r in constituents.where(f"upper(trim(symbol)) = '{gone}'").select("cik").collect()]
    fewer = constituents.where(~constituents["cik"].isin(cik)).checkpoint()
    after = stream_mart_refresh(spark, landing, fewer, f"{tmp_path}/t", f"{tmp_path}/c")
    assert after.where(f"symbol_norm = '{gone}'").count() == 0 and after.count() > 0


def test_one_owner_in_two_spellings_is_listed_once(spark):
    filing = spark.sql("select 'a' accession_number, date'2024-01-02' trans_date, 5.0D est_acquire_value, 0.0D est_dispose_value")
    owners = spark.createDataFrame(
        [("a", "0001900080", "DOE JANE", "Director", ""), ("a", "1900080", "DOE JANE", "Director", ""), ("a", "77", "ROE", "Officer", "CFO")],
        "accession_number string, rptownercik string, rptownername string, rptowner_relationship string, rptowner_title string",
    )
    found = analytics.breakdown_rows(filing, owners, "buy").collect()
    assert [(r["owner_cik"], r["role"]) for r in found] == [("0001900080", "Director"), ("77", "CFO")]


def test_relationships_stay_as_stored(spark):
    rows = spark.createDataFrame([("a", "1", " Director "), ("b", "2", "  "), ("c", "3", None)], "accession_number string, rptownercik string, rptowner_relationship string")
    assert [r["relationship"] for r in dims.owner_roles(rows).orderBy("rptownercik").collect()] == [" Director ", "Unknown", "Unknown"]


def test_the_whole_directory_is_searched(spark):
    stocks = spark.createDataFrame([("AB", "Ab Group", "Energy")], "ticker string, company string, sector string")
    insiders = spark.range(30_000).selectExpr("concat('P', lpad(id, 6, '0')) name_upper", "concat('p', id) name", "'Director' role", "'' title", "string(id) cik")
    both = directory.combined_directory(stocks, insiders)
    assert [r["label"] for r in directory.search_directory(both, "p29999 group").collect()] == ["Ab Group", "p29999"]
    assert directory.search_directory(both, None).count() == 30_001 and directory.search_directory(both, None, 8).count() == 8


def test_staged_bar_files(spark):
    text = '{"symbol":"A.B","date":"2026-01-02","open":5,"SMA200":null,"volume":7,"other":1}\n\n{"date":"2026-01-05","symbol":"C","close":1.25}\n'
    files = spark.createDataFrame([("f", text)], "file_name string, text string").selectExpr("*", "timestamp'2026-01-06' modified_at")
    found = staged_price_bars(files)
    assert dict(found.dtypes)["SMA200"] == "double"
    assert [(r["symbol"], str(r["date"]), r["open"], r["close"], r["volume"], r["source_file"]) for r in found.collect()] == [("A.B", "2026-01-02", 5.0, None, 7, "f"), ("C", "2026-01-05", None, 1.25, None, "f")]


def test_price_panel(spark):
    quote = "struct<ticker:string,Open:double,High:double,Low:double,Close:double,Volume:double>"
    panel = spark.createDataFrame([("2021-01-04", [("A-B", 1.0, 2.0, float("nan"), 1.5, 9.0), ("ZZ", 1.0, 1.0, 1.0, 1.0, 1.0)])], f"bar_date string, quotes array<{quote}>")
    constituents = spark.createDataFrame([("a.b ",), ("A.B",), ("",), ("Q",)], "symbol string")
    assert [tuple(r) for r in panel_price_bars(panel, constituents).collect()] == [("A.B", "2021-01-04", 1.0, 2.0, None, 1.5, 9)]
