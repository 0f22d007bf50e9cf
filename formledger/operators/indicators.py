"""Daily bar cleaning, moving averages, MACD and entry signals.

Every indicator is computed per symbol in date order. Re-sent copies of a bar are
first collapsed by an aggregate on (symbol, date) that combines map-side, so even
a symbol with a flood of copies reaches the per-symbol steps as one row per
trading day. The window frames then partition those de-duplicated bars by symbol,
and the grouped EMA pass reuses that partitioning. One
symbol's history is a few thousand bars at most, so the per-symbol work fits a
task.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formledger.functions import finite_or_null, strip_ws

PRICE_COLUMNS = ["open", "high", "low", "close"]
SMA_BARS = 200
EMA_FAST, EMA_SLOW, EMA_SIGNAL = 12, 26, 9
TREND_BARS = 4
CROSS_BARS = 3
CROSS_EPS = 4e-6
HISTORY_DAYS = 420

def latest_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date): the row loaded last; NaN and infinities become NULL.

    Copies combine map-side before the shuffle on (symbol, date). Rows tied on ``loaded_at``
    are ranked by their values, so the pick never depends on row order.
    """
    latest = bars.groupBy("symbol", "date").agg(
        F.max(F.struct("loaded_at", *PRICE_COLUMNS, "volume")).alias("b")
    )
    return latest.select(
        "symbol",
        "date",
        *[finite_or_null(F.col(f"b.{c}")).alias(c) for c in PRICE_COLUMNS],
        F.col("b.volume").alias("volume"),
        F.col("b.loaded_at").alias("loaded_at"),
    )


def has_prices() -> Column:
    return F.col("open").isNotNull() | F.col("close").isNotNull()


def clean_price_bars(bars: DataFrame, strict: bool = False) -> DataFrame:
    """Latest row per bar, numbers sanitised, bars without open and close dropped, year stamped."""
    out = latest_bars(bars).filter(has_prices())
    if strict:
        out = out.filter(F.greatest(*[F.col(c).isNull() for c in PRICE_COLUMNS + ["volume"]]) == F.lit(False))
    return out.select(
        "symbol", "date", *PRICE_COLUMNS, "volume", F.year("date").cast("long").alias("year")
    )


def _macd_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    # The EMA is a recursion, so no window frame expresses it; pandas' ewm with
    # adjust=False is the recurrence e = (1 - a) * e_prev + a * x seeded with the
    # first close, carrying the value over missing closes.
    pdf = pdf.sort_values("date", kind="mergesort")
    close = pdf["close"].astype("float64")
    fast = close.ewm(span=EMA_FAST, adjust=False).mean()
    slow = close.ewm(span=EMA_SLOW, adjust=False).mean()
    line = fast - slow
    signal = line.ewm(span=EMA_SIGNAL, adjust=False).mean()
    hist = line - signal
    # A cross needs the bar before it and a full window of histogram values with a clear dip or peak.
    before, last = hist.shift(), hist.rolling(CROSS_BARS, min_periods=CROSS_BARS)
    up = (before <= 0) & (line > signal) & (line < 0) & (signal < 0) & (last.min() < -CROSS_EPS)
    down = (before >= 0) & (line < signal) & (line > 0) & (signal > 0) & (last.max() > CROSS_EPS)
    return pdf.assign(macd=line, macd_signal=signal, macd_hist=hist, cross=up.astype("int64") - down.astype("int64"))


# The grouped pandas function travels to executors by value, so executors need
# only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_macd(latest: DataFrame) -> DataFrame:
    """Add MACD(12, 26, 9) and its ``cross`` signal, in one grouped pass over each symbol's bars."""
    latest = latest.drop("loaded_at")
    found = "macd double, macd_signal double, macd_hist double, cross long"
    schema = T.StructType([*latest.schema.fields, *T.StructType.fromDDL(found).fields])
    out = latest.groupBy("symbol").applyInPandas(_macd_frame, schema)
    return out.withColumns({c: finite_or_null(F.col(c)) for c in ("macd", "macd_signal", "macd_hist")})


def _w(lo: int) -> Window:
    return Window.partitionBy("symbol").orderBy("date").rowsBetween(lo, 0)


def with_trend(latest: DataFrame) -> DataFrame:
    """Add the 200-bar average ``sma200`` and whether open and close kept to one side of it."""
    sma_frame, trend_frame = _w(1 - SMA_BARS), _w(1 - TREND_BARS)
    out = latest.withColumn(
        "sma200",
        F.when(F.count("close").over(sma_frame) == SMA_BARS, F.avg("close").over(sma_frame)),
    )
    above = F.coalesce((F.col("open") > F.col("sma200")) & (F.col("close") > F.col("sma200")), F.lit(False))
    below = F.coalesce((F.col("open") < F.col("sma200")) & (F.col("close") < F.col("sma200")), F.lit(False))
    return out.withColumn(
        "trend",
        F.when(F.count_if(above).over(trend_frame) == TREND_BARS, F.lit(1))
        .when(F.count_if(below).over(trend_frame) == TREND_BARS, F.lit(-1))
        .otherwise(F.lit(0))
        .cast("long"),
    )


def indicators(bars: DataFrame) -> DataFrame:
    """All indicators over raw bars: latest row per bar, SMA200, MACD and the signals.

    The window functions come first: the grouped pass then finds the bars already
    partitioned by symbol, so they are shuffled on it once."""
    return with_macd(with_trend(latest_bars(bars))).withColumn(
        "pre_signal",
        F.when((F.col("trend") == F.col("cross")) & (F.col("trend") != 0), F.col("trend")).otherwise(F.lit(0)).cast("long"),
    )


SIGNAL_COLUMNS = ["symbol", "date", "close", "sma200", "macd", "macd_signal", "macd_hist", "pre_signal"]


def price_signals(bars: DataFrame) -> DataFrame:
    """Indicators and the entry signal per bar; bars without open and close are dropped."""
    return indicators(bars).filter(has_prices()).select(*SIGNAL_COLUMNS)


def refresh_indicator_window(bars: DataFrame, start, end) -> DataFrame:
    """Signals for ``[start, end]`` computed from bars dated ``start - 420 days`` onward."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    scoped = bars.filter(F.col("date").between(F.lit(start_d - dt.timedelta(days=HISTORY_DAYS)), F.lit(end_d)))
    return price_signals(scoped).filter(F.col("date").between(F.lit(start_d), F.lit(end_d)))


def latest_close(bars: DataFrame) -> DataFrame:
    """Per symbol, the latest date with a non-null close and that close."""
    return (
        latest_bars(bars)
        .filter(F.col("close").isNotNull())
        .groupBy("symbol")
        .agg(F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"))
    )


def vendor_symbol(c: Column) -> Column:
    """Index spelling to price-vendor spelling (``BRK.B`` -> ``BRK-B``)."""
    return F.translate(F.upper(strip_ws(c)), ".", "-")


def index_symbol(c: Column) -> Column:
    """Price-vendor spelling back to index spelling (``BRK-B`` -> ``BRK.B``)."""
    return F.translate(F.upper(strip_ws(c)), "-", ".")


def price_series(bars: DataFrame, ticker_vendor: Column | str) -> DataFrame:
    """One symbol's chart series; missing prices read 0, missing indicators stay NULL.

    The symbol filter runs before the per-symbol passes, which is exact because
    every indicator only looks at its own symbol.
    """
    sym = F.lit(ticker_vendor) if isinstance(ticker_vendor, str) else ticker_vendor
    one = bars.filter(F.col("symbol") == sym)
    out = indicators(one)
    return out.select(
        "date",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PRICE_COLUMNS],
        "sma200",
        "macd",
        "macd_signal",
        "macd_hist",
    ).orderBy("date")
