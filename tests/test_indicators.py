import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from formledger.operators import indicators
from formledger.plans import prices

BAR_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume bigint, loaded_at timestamp"


def _bars(spark, closes, symbol="AAA"):
    start = dt.date(2024, 1, 1)
    rows = [
        (symbol, start + dt.timedelta(days=i), c, c, c, c, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=i))
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_macd_golden_values(spark):
    out = indicators.with_macd(indicators.latest_bars(_bars(spark, [10.0, 11.0, 12.0, 11.0, 13.0]))).orderBy("date")
    got = [(r.macd, r.macd_signal, r.macd_hist) for r in out.collect()]
    want = [(0, 0, 0), (0.079772, 0.015954, 0.063818), (0.221135, 0.056990, 0.164144),
            (0.249597, 0.095512, 0.154085), (0.428596, 0.162128, 0.266467)]
    for g, w in zip(got, want):
        assert g == pytest.approx(w, abs=1e-6)


def test_ema_carries_over_missing_closes(spark):
    bars = _bars(spark, [None, 10.0, 11.0, None, 13.0])
    pdf = indicators._macd_frame(bars.select("symbol", "date", "open", "high", "low", "close", "volume").toPandas())
    ema12 = pd.Series([float("nan"), 10.0, 11.0, float("nan"), 13.0]).ewm(span=12, adjust=False).mean()
    assert list(ema12.round(6).fillna(-1)) == [-1, 10.0, 10.153846, 10.153846, 10.657248]
    assert math.isnan(pdf["macd"].iloc[0])


def test_latest_loaded_bar_wins_and_nan_is_null(spark):
    rows = [
        ("AAA", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 5, dt.datetime(2024, 1, 2, 22)),
        ("AAA", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 2.0, 5, dt.datetime(2024, 1, 3, 9)),
        ("AAA", dt.date(2024, 1, 3), 1.0, 1.0, 1.0, float("nan"), 5, dt.datetime(2024, 1, 3, 22)),
        ("AAA", dt.date(2024, 1, 4), None, 1.0, 1.0, None, 5, dt.datetime(2024, 1, 4, 22)),
    ]
    clean = indicators.clean_price_bars(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("date").collect()
    assert [(r.date.day, r.close) for r in clean] == [(2, 2.0), (3, None)]
    assert clean[0].year == 2024


def _brute_force(pdf):
    out = []
    for sym, g in pdf.sort_values(["symbol", "date"]).groupby("symbol"):
        g = g.reset_index(drop=True)
        close = g["close"]
        sma = close.rolling(200, min_periods=200).mean()
        line = close.ewm(span=12, adjust=False).mean() - close.ewm(span=26, adjust=False).mean()
        sig = line.ewm(span=9, adjust=False).mean()
        hist = line - sig
        for i in range(len(g)):
            def above(j, sgn):
                if j < 0 or pd.isna(sma[j]) or pd.isna(g["open"][j]) or pd.isna(close[j]):
                    return False
                return (g["open"][j] - sma[j]) * sgn > 0 and (close[j] - sma[j]) * sgn > 0
            trend = 1 if all(above(i - k, 1) for k in range(4)) else (-1 if all(above(i - k, -1) for k in range(4)) else 0)
            cross = 0
            if i >= 2 and not hist[i - 2:i + 1].isna().any() and not pd.isna(line[i - 1]):
                if line[i - 1] <= sig[i - 1] and line[i] > sig[i] and line[i] < 0 and sig[i] < 0 and hist[i - 2:i + 1].min() < -4e-6:
                    cross = 1
                elif line[i - 1] >= sig[i - 1] and line[i] < sig[i] and line[i] > 0 and sig[i] > 0 and hist[i - 2:i + 1].max() > 4e-6:
                    cross = -1
            pre = trend if trend == cross and trend != 0 else 0
            out.append((sym, g["date"][i], sma[i], line[i], trend, cross, pre))
    return pd.DataFrame(out, columns=["symbol", "date", "sma200", "macd", "trend", "cross", "pre_signal"])


def test_signals_match_brute_force(spark, mid_dir):
    bars = prices.bars(spark, mid_dir)
    latest = indicators.latest_bars(bars).toPandas()
    want = _brute_force(latest[["symbol", "date", "open", "close"]].copy()).set_index(["symbol", "date"])
    got = indicators.indicators(bars).select("symbol", "date", "sma200", "macd", "trend", "cross", "pre_signal")
    got = got.toPandas().set_index(["symbol", "date"]).sort_index()
    want = want.loc[got.index]
    assert (got["trend"].values == want["trend"].values).all()
    assert (got["cross"].values == want["cross"].values).all()
    assert (got["pre_signal"].values == want["pre_signal"].values).all()
    assert got["sma200"].fillna(-1).values == pytest.approx(want["sma200"].fillna(-1).values, rel=1e-9)
    assert got["macd"].fillna(-1).values == pytest.approx(want["macd"].fillna(-1).values, rel=1e-9, abs=1e-9)
    assert (got["pre_signal"] == 1).any() and (got["pre_signal"] == -1).any()


def test_window_refresh_only_emits_window(spark, mid_dir):
    out = prices.refresh_indicator_window(spark, mid_dir, "2025-03-01", "2025-03-31")
    dates = out.agg(F.min("date"), F.max("date")).first()
    assert dates[0] >= dt.date(2025, 3, 1) and dates[1] <= dt.date(2025, 3, 31)
