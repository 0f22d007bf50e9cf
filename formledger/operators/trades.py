"""Filings related to prices: returns, as-of alignment and price windows around trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formledger.functions import strip_ws, upper_trim
from formledger.operators.indicators import PRICE_COLUMNS, clean_price_bars, index_symbol, latest_bars, latest_close, vendor_symbol


def implied_trade_price(mart: DataFrame) -> DataFrame:
    notional = F.col("est_acquire_value") + F.col("est_dispose_value")
    shares = F.col("shares_acquired") + F.col("shares_disposed")
    return mart.select("accession_number", "symbol_norm", F.when(shares > 0, notional / shares).alias("price"))


def transaction_returns(mart: DataFrame, bars: DataFrame) -> DataFrame:
    """Each filing's implied price against its symbol's latest close, in percent."""
    closes = latest_close(bars).select(F.col("symbol").alias("__vendor"), "last_close")
    priced = implied_trade_price(mart).withColumn("__vendor", vendor_symbol(F.col("symbol_norm")))
    joined = priced.join(closes, "__vendor", "left")
    ret = F.when(F.col("price") != 0, (F.col("last_close") - F.col("price")) / F.col("price") * 100)
    return joined.select("accession_number", "price", "last_close", ret.alias("return_pct"))


def cluster_returns(clusters: DataFrame, bars: DataFrame, below_cost_only: bool = False) -> DataFrame:
    """Each cluster's implied price against the latest close; optionally only those below cost."""
    closes = latest_close(bars).select(F.col("symbol").alias("__vendor"), "last_close")
    keyed = clusters.withColumn("__vendor", vendor_symbol(F.col("symbol_norm")))
    joined = keyed.join(closes, "__vendor", "left")
    ip = F.col("implied_price")
    out = joined.select(
        "symbol_norm",
        "week",
        "implied_price",
        "last_close",
        ((F.col("last_close") - ip) / ip * 100).alias("return_pct"),
        F.coalesce((ip > 0) & (F.col("last_close") < ip - 1e-9), F.lit(False)).alias("below_cost"),
    )
    return out.filter(F.col("below_cost")) if below_cost_only else out


def _trades(mart: DataFrame) -> DataFrame:
    return mart.filter(F.col("trans_date").isNotNull() & F.col("symbol_norm").isNotNull()).select(
        "accession_number", F.col("symbol_norm").alias("symbol"), "trans_date"
    )


def _index_bars(bars: DataFrame) -> DataFrame:
    return clean_price_bars(bars).select(index_symbol(F.col("symbol")).alias("symbol"), "date", "close")


def align_to_trading_day(mart: DataFrame, bars: DataFrame) -> DataFrame:
    """Forward as-of join: the first bar on or after each trade date, else the symbol's last bar.

    Instead of sorting trades together with bars per symbol (one task per symbol,
    which a hot issuer would overload), each bar is expanded to the calendar days
    it answers for, (previous bar, this bar]; trades then find their bar with an
    equi-join on (symbol, day), which spreads a hot symbol over many keys. The
    expansion is bounded by calendar days per symbol. Trades before the first bar
    take the first bar, trades after the last bar take the last bar.
    """
    b = _index_bars(bars)
    order = Window.partitionBy("symbol").orderBy("date")
    spans = b.withColumn("prev", F.lag("date").over(order))
    days = spans.select(
        "symbol",
        F.explode(F.sequence(F.coalesce(F.date_add("prev", 1), F.col("date")), F.col("date"))).alias("trans_date"),
        F.col("date").alias("span_date"),
        F.col("close").alias("span_close"),
    )
    ends = b.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.min_by("close", "date").alias("first_close"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
    )
    t = _trades(mart).join(ends, "symbol")
    t = t.join(days, ["symbol", "trans_date"], "left")
    early = F.col("trans_date") <= F.col("first_date")
    late = F.col("trans_date") > F.col("last_date")
    return t.select(
        "accession_number",
        F.when(early, F.col("first_date")).when(late, F.col("last_date")).otherwise(F.col("span_date")).alias("bar_date"),
        F.when(early, F.col("first_close")).when(late, F.col("last_close")).otherwise(F.col("span_close")).alias("bar_close"),
    )


def prices_around_trade(mart: DataFrame, bars: DataFrame, months: int = 2) -> DataFrame:
    """Range join: each trade with its symbol's bars within +-``months`` calendar months.

    Trades are expanded to the calendar months their window touches and joined to
    bars on (symbol, month); the exact bounds are a residual filter. Month ends
    clamp (``add_months``).
    """
    t = _trades(mart).select(
        "accession_number",
        "symbol",
        F.add_months("trans_date", -months).alias("lo"),
        F.add_months("trans_date", months).alias("hi"),
    )
    t = t.withColumn(
        "month", F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month")))
    )
    b = _index_bars(bars).withColumn("month", F.trunc("date", "month"))
    return t.join(b, ["symbol", "month"]).filter(F.col("date").between(F.col("lo"), F.col("hi"))).select(
        "accession_number", "date", "close"
    )


def symbol_universe(constituents: DataFrame) -> DataFrame:
    s = upper_trim(F.col("symbol"))
    return (
        constituents.select(s.alias("symbol"))
        .filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
        .distinct()
        .select("symbol", F.translate("symbol", ".", "-").alias("vendor_symbol"))
    )


def stock_directory(constituents: DataFrame, bars: DataFrame) -> DataFrame:
    """Constituent stocks with sector and their latest close and its date."""
    companies = (
        constituents.select(
            upper_trim(F.col("symbol")).alias("ticker"),
            strip_ws(F.col("security")).alias("company"),
            strip_ws(F.col("gics_sector")).alias("sector"),
        )
        .filter(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
        .groupBy("ticker")
        .agg(F.min("company").alias("company"), F.min("sector").alias("sector"))
    )
    closes = latest_close(bars.withColumn("symbol", index_symbol(F.col("symbol")))).select(
        F.col("symbol").alias("ticker"), "last_close", "last_date"
    )
    return companies.join(closes, "ticker", "left").select("ticker", "company", "sector", "last_close", "last_date").orderBy("ticker")


def closes_by_day(bars: DataFrame) -> DataFrame:
    """(symbol, day, date, close): for each calendar day, the symbol's first close on or after it.

    Lookups as of any day are then equi-joins on (symbol, day), which spread a hot symbol over
    its days. There are as many rows as calendar days from a symbol's first bar to its last.
    Bars count if their latest version closed above 0."""
    closes = latest_bars(bars).filter(F.col("close") > 0).select("symbol", "date", "close")
    before = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    spans = closes.withColumn("start", F.coalesce(F.date_add(before, 1), "date"))
    return spans.select("symbol", F.explode(F.sequence("start", "date")).alias("day"), "date", "close")


HORIZONS = (1, 3, 6)


def cluster_backtest(clusters: DataFrame, constituents: DataFrame, bars: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Returns of each cluster's stock after the cluster became public, against all constituents.

    A position opens at the first bar after the cluster's last filing date and closes at the first
    one on or after the same day of a later month. The benchmark is worked out once for each pair of
    dates, however many clusters share it: the mean return of the constituents with bars on both."""
    lookup = closes_by_day(bars)
    months = F.explode(F.array(*[F.lit(m).cast("long") for m in horizons]))
    rows = clusters.select("symbol_norm", "week", vendor_symbol(F.col("symbol_norm")).alias("symbol"), F.date_add("last_filing", 1).alias("day"), months.alias("months"))
    # Stocks listed later are looked up from their first bar on.
    listed = lookup.groupBy("symbol").agg(F.min("date").alias("listed"))
    rows = rows.join(listed, "symbol", "left").withColumn("day", F.when(F.col("day").isNotNull(), F.greatest("day", "listed"))).drop("listed")
    opened = rows.join(lookup.withColumnsRenamed({"date": "entry_date", "close": "entry_close"}), ["symbol", "day"], "left")
    opened = opened.drop("day").withColumn("day", F.add_months("entry_date", F.col("months").cast("int")))
    closed = opened.join(lookup.withColumnsRenamed({"date": "exit_date", "close": "exit_close"}), ["symbol", "day"], "left")

    members = symbol_universe(constituents).select(F.col("vendor_symbol").alias("symbol")).distinct()
    closes = latest_bars(bars).filter(F.col("close") > 0).select("symbol", "date", "close").join(members, "symbol")
    pairs = closed.filter(F.col("exit_date").isNotNull()).select("entry_date", "exit_date").distinct()
    held = pairs.join(closes.withColumnsRenamed({"date": "entry_date", "close": "entry_close"}), "entry_date")
    held = held.join(closes.withColumnsRenamed({"date": "exit_date", "close": "exit_close"}), ["symbol", "exit_date"])
    gain = (F.col("exit_close") / F.col("entry_close") - 1) * 100
    benchmark = held.groupBy("entry_date", "exit_date").agg(F.avg(gain).alias("benchmark_pct"))
    return closed.join(benchmark, ["entry_date", "exit_date"], "left").select(
        "symbol_norm", "week", "months", "entry_date", "exit_date", gain.alias("return_pct"), "benchmark_pct"
    )


def summarise_backtest(returns: DataFrame) -> DataFrame:
    """Per horizon: clusters with a return, their mean return above the benchmark, and the share that beat it."""
    excess = F.col("return_pct") - F.col("benchmark_pct")
    return (
        returns.groupBy("months")
        .agg(
            F.count(excess).cast("long").alias("clusters"),
            F.avg(excess).alias("mean_excess_pct"),
            (F.count_if(excess > 0) * 100 / F.nullif(F.count(excess), F.lit(0))).alias("beat_pct"),
        )
        .orderBy("months")
    )


def price_coverage(constituents: DataFrame, bars: DataFrame) -> DataFrame:
    """How complete each constituent's bars are, over the days on which any symbol has one.

    Trading days are numbered, so the days between two bars are a difference of their numbers.
    A constituent without bars has 0 of them and nothing else."""
    calendar = bars.select("date").distinct().withColumn("number", F.row_number().over(Window.orderBy("date")))
    last = F.struct("loaded_at", *PRICE_COLUMNS, "volume")
    days = bars.groupBy("symbol", "date").agg(F.count("*").alias("sent"), F.max(last).alias("last")).join(calendar, "date")
    close = F.col("last.close")
    unusable = close.isNull() | F.isnan(close) | (F.abs(close) == float("inf"))
    found = days.groupBy(F.col("symbol").alias("vendor_symbol")).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("held"),
        F.min("number").alias("first"),
        F.max("number").alias("last"),
        F.count_if(unusable).alias("no_close"),
        F.count_if(F.col("sent") > 1).alias("resent"),
    )
    newest = calendar.agg(F.max("number")).scalar()
    return symbol_universe(constituents).join(found, "vendor_symbol", "left").select(
        "symbol",
        "first_date",
        "last_date",
        F.coalesce("held", F.lit(0)).cast("long").alias("bars"),
        (F.col("last") - F.col("first") + 1 - F.col("held")).cast("long").alias("missing_days"),
        (newest - F.col("last")).cast("long").alias("stale_days"),
        F.col("no_close").cast("long").alias("no_close"),
        F.col("resent").cast("long").alias("resent"),
    )
