"""Each stream, stopped after part of its input and restarted, ends equal to its batch job."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from formledger import catalog
from formledger.plans import filings, prices
from formledger.streaming.mart import stream_mart_refresh
from formledger.streaming.prices import stream_price_signals


MART_DOUBLES = ("shares_acquired", "shares_disposed", "est_acquire_value", "est_dispose_value")


def _same(a, b, keys, tol_cols=()):
    assert a.count() == b.count()
    cols = [c for c in a.columns if c not in keys]
    diff = a.alias("a").join(b.alias("b"), keys, "full_outer")
    bad = F.lit(False)
    for c in cols:
        if c in tol_cols:
            # Sums of doubles depend on row order, so compare them to a relative tolerance.
            x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
            bad = bad | ~F.equal_null(x.isNull(), y.isNull())
            bad = bad | (F.abs(x - y) > 1e-9 * F.greatest(F.lit(1.0), F.abs(x), F.abs(y)))
        else:
            bad = bad | ~F.equal_null(F.col(f"a.{c}"), F.col(f"b.{c}"))
    assert diff.filter(bad).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_mart_stream_with_restart_equals_batch_mart(spark, request, folder, tmp_path):
    small_dir = request.getfixturevalue(folder)
    root = str(tmp_path)
    landing = {n: f"{root}/landing/{n}" for n in catalog.FILING_TABLES}
    raw = {n: catalog.read_table(spark, small_dir, n) for n in catalog.FILING_TABLES}
    constituents = catalog.read_table(spark, small_dir, catalog.CONSTITUENT)
    for n, df in raw.items():
        df.filter(F.col("year").isNotNull()).write.parquet(landing[n])
    stream_mart_refresh(spark, landing, constituents, f"{root}/store", f"{root}/checkpoint")
    for n, df in raw.items():
        df.filter(F.col("year").isNull()).write.mode("append").parquet(landing[n])
    streamed = stream_mart_refresh(spark, landing, constituents, f"{root}/store", f"{root}/checkpoint")
    batch = filings.filing_mart(spark, small_dir)
    _same(streamed.select(*batch.columns), batch, ["accession_number"], tol_cols=MART_DOUBLES)


def test_price_stream_with_restart_equals_full_refresh(spark, small_dir, tmp_path):
    root = str(tmp_path)
    bars = catalog.read_table(spark, small_dir, catalog.PRICE_BAR)
    cut = F.lit(dt.datetime(2025, 7, 1)).cast("timestamp")
    bars.filter(F.col("loaded_at") < cut).write.parquet(f"{root}/landing")
    stream_price_signals(spark, f"{root}/landing", f"{root}/store", f"{root}/checkpoint")
    bars.filter(F.col("loaded_at") >= cut).write.mode("append").parquet(f"{root}/landing")
    streamed = stream_price_signals(spark, f"{root}/landing", f"{root}/store", f"{root}/checkpoint")
    full = prices.price_signals(spark, small_dir)
    _same(streamed, full, ["symbol", "date"], tol_cols=("close", "sma200", "macd", "macd_signal", "macd_hist"))


def test_mart_stream_joins_rows_of_one_filing_across_batches(spark, small_dir, tmp_path):
    # Submissions land first, their owners and lines in a later batch, then some lines again.
    root = str(tmp_path)
    landing = {n: f"{root}/landing/{n}" for n in catalog.FILING_TABLES}
    raw = {n: catalog.read_table(spark, small_dir, n) for n in catalog.FILING_TABLES}
    constituents = catalog.read_table(spark, small_dir, catalog.CONSTITUENT)
    raw[catalog.SUBMISSION].write.parquet(landing[catalog.SUBMISSION])
    raw[catalog.OWNER].limit(0).write.parquet(landing[catalog.OWNER])
    raw[catalog.LINE].limit(0).write.parquet(landing[catalog.LINE])
    args = (spark, landing, constituents, f"{root}/store", f"{root}/checkpoint")
    first = stream_mart_refresh(*args)
    assert first.filter(F.col("line_count") > 0).count() == 0
    raw[catalog.OWNER].write.mode("append").parquet(landing[catalog.OWNER])
    raw[catalog.LINE].write.mode("append").parquet(landing[catalog.LINE])
    stream_mart_refresh(*args)
    raw[catalog.LINE].limit(50).write.mode("append").parquet(landing[catalog.LINE])
    streamed = stream_mart_refresh(*args)
    batch = filings.filing_mart(spark, small_dir)
    _same(streamed.select(*batch.columns), batch, ["accession_number"], tol_cols=MART_DOUBLES)
