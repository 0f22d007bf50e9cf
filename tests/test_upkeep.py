import datetime as dt

from pyspark.sql import functions as F

from formledger.operators import bar_store, upkeep
from formledger.plans import prices
from formledger.plans import upkeep as jobs
from formledger.sources import tables


def test_upsert_is_idempotent_and_keeps_other_keys(spark):
    schema = "k string, v bigint, t bigint"
    stored = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], schema)
    batch = spark.createDataFrame([("b", 20, 2), ("c", 3, 2), ("c", 30, 3)], schema)
    once = upkeep.upsert(stored, batch, ["k"], "t")
    twice = upkeep.upsert(once, batch, ["k"], "t")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.k: r.v for r in once.collect()} == {"a": 1, "b": 20, "c": 30}


def test_bulk_load_rerun_changes_nothing(spark, small_dir, tmp_path):
    target = str(tmp_path / "bulk")
    first = {r.table: r for r in jobs.load_bulk_filings(spark, small_dir, target).collect()}
    sizes = {t: tables.read_stored(spark, f"{target}/{t}").count() for t in upkeep.FILING_KEYS}
    assert {t: first[t].keys for t in first} == sizes
    jobs.load_bulk_filings(spark, small_dir, target)
    assert {t: tables.read_stored(spark, f"{target}/{t}").count() for t in upkeep.FILING_KEYS} == sizes
    for t, keys in upkeep.FILING_KEYS.items():
        df = tables.read_stored(spark, f"{target}/{t}")
        assert df.groupBy(*keys).count().filter("count > 1").count() == 0


def test_purge_writes_children_first_and_keeps_unparseable(spark, small_dir, tmp_path):
    target = str(tmp_path / "raw")
    for t in upkeep.FILING_KEYS:
        tables.write_table(spark.read.parquet(f"{small_dir}/{t}.parquet"), f"{target}/{t}")
    preview = {r.table: r.rows_deleted for r in jobs.purge_filing_year(spark, small_dir, 2024).collect()}
    jobs.purge_filing_year(spark, small_dir, 2024, dry_run=False, target=target)
    after = {r.table: r.rows_deleted for r in jobs.purge_filing_year(spark, small_dir, 2024, target=target).collect()}
    assert after == {"form_line": 0, "form_owner": 0, "form_submission": 0}
    left = tables.read_stored(spark, f"{target}/form_submission").count()
    total = spark.read.parquet(f"{small_dir}/form_submission.parquet").count()
    assert left == total - preview["form_submission"]


def test_price_store_incremental_equals_full(spark, small_dir, tmp_path):
    bars = prices.bars(spark, small_dir)
    store = str(tmp_path / "store")
    cut = F.lit(dt.datetime(2025, 3, 1)).cast("timestamp")
    bar_store.apply_batch(spark, store, bars.filter(F.col("loaded_at") < cut))
    bar_store.apply_batch(spark, store, bars.filter(F.col("loaded_at") >= cut))
    bar_store.apply_batch(spark, store, bars.filter(F.col("loaded_at") >= cut))
    inc = bar_store.read_signals(spark, store)
    full = prices.price_signals(spark, small_dir)
    assert inc.count() == full.count()
    diff = inc.join(full, ["symbol", "date"], "full_outer").filter(
        ~F.equal_null(inc["pre_signal"], full["pre_signal"])
        | (F.abs(F.coalesce(inc["macd"], F.lit(0.0)) - F.coalesce(full["macd"], F.lit(0.0))) > 1e-9)
        | ~F.equal_null(inc["sma200"].isNull(), full["sma200"].isNull())
    )
    assert diff.count() == 0
