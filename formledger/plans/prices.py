"""Price jobs: bar cleaning, indicators and signals, and filings set against prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger import catalog
from formledger.operators import analytics, bar_store, indicators, trades, upkeep
from formledger.plans.filings import DEFAULT_AS_OF, mart, owners
from formledger.session import ensure_checkpoint_dir, work_dir
from formledger.sources import reference_files, tables

# Default window of the windowed indicator refresh: the last full calendar year of bars.
DEFAULT_WINDOW = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def bars(spark: SparkSession, base: str) -> DataFrame:
    return catalog.read_table(spark, base, catalog.PRICE_BAR)


def clean_price_bars(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    return indicators.clean_price_bars(bars(spark, base), strict)


def latest_close(spark: SparkSession, base: str) -> DataFrame:
    return indicators.latest_close(bars(spark, base))


def sma200(spark: SparkSession, base: str) -> DataFrame:
    return indicators.with_trend(indicators.latest_bars(bars(spark, base))).select("symbol", "date", "sma200")


def macd(spark: SparkSession, base: str) -> DataFrame:
    return indicators.with_macd(indicators.latest_bars(bars(spark, base))).select(
        "symbol", "date", "macd", "macd_signal", "macd_hist"
    )


def trend_signal(spark: SparkSession, base: str) -> DataFrame:
    return indicators.with_trend(indicators.latest_bars(bars(spark, base))).select("symbol", "date", "trend")


def macd_cross_signal(spark: SparkSession, base: str) -> DataFrame:
    return indicators.with_macd(indicators.latest_bars(bars(spark, base))).select("symbol", "date", "cross")


def entry_signals(spark: SparkSession, base: str) -> DataFrame:
    return (
        indicators.indicators(bars(spark, base))
        .filter(indicators.has_prices())
        .select("symbol", "date", "pre_signal")
    )


def price_signals(spark: SparkSession, base: str) -> DataFrame:
    """Indicators and entry signals for every bar with a price (no write)."""
    return indicators.price_signals(bars(spark, base))


def refresh_indicator_window(spark: SparkSession, base: str, start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1]) -> DataFrame:
    return indicators.refresh_indicator_window(bars(spark, base), start, end)


def price_series(spark: SparkSession, base: str, ticker: str | None = None) -> DataFrame:
    """One symbol's chart series; by default the lowest constituent symbol."""
    if ticker is not None:
        return indicators.price_series(bars(spark, base), ticker.strip().upper().replace(".", "-"))
    first = trades.symbol_universe(catalog.read_table(spark, base, catalog.CONSTITUENT)).agg(
        F.min("vendor_symbol")
    ).scalar()
    return indicators.price_series(bars(spark, base), first)


def symbol_universe(spark: SparkSession, base: str) -> DataFrame:
    return trades.symbol_universe(catalog.read_table(spark, base, catalog.CONSTITUENT))


def stock_directory(spark: SparkSession, base: str) -> DataFrame:
    return trades.stock_directory(catalog.read_table(spark, base, catalog.CONSTITUENT), bars(spark, base))


def transaction_returns(spark: SparkSession, base: str) -> DataFrame:
    return trades.transaction_returns(mart(spark, base), bars(spark, base))


def cluster_returns(spark: SparkSession, base: str, below_cost_only: bool = False) -> DataFrame:
    m = mart(spark, base)
    clusters = analytics.insider_clusters(m, owners(spark, base), "buy", limit=None)
    return trades.cluster_returns(clusters, bars(spark, base), below_cost_only)


def align_to_trading_day(spark: SparkSession, base: str) -> DataFrame:
    return trades.align_to_trading_day(mart(spark, base), bars(spark, base))


def prices_around_trade(spark: SparkSession, base: str, months: int = 2) -> DataFrame:
    return trades.prices_around_trade(mart(spark, base), bars(spark, base), months)


# Default split of the bar table into a stored part and an incoming batch.
DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def upsert_price_bars(spark: SparkSession, base: str, cutoff=DEFAULT_CUTOFF, target: str | None = None) -> DataFrame:
    """Store bars loaded before ``cutoff``, then merge the bars loaded at or after it.

    Only the year partitions the batch touches are rewritten; the result has one
    row per (symbol, date), the last loaded one.
    """
    ensure_checkpoint_dir(spark)
    target = target or work_dir(spark, "upsert_price_bars")
    all_bars = bars(spark, base).select(*bar_store.RAW_COLUMNS)
    stored = all_bars.filter(F.col("loaded_at") < F.lit(cutoff))
    batch = all_bars.filter(F.col("loaded_at") >= F.lit(cutoff))
    path = f"{target}/raw"
    first = bar_store.merge_raw(None, stored)
    tables.write_table(first, path, partition_by=["year"])
    tables.rewrite_partitions(bar_store.merge_raw(spark.read.parquet(path), batch), path, ["year"])
    return spark.read.parquet(path).select(*bar_store.RAW_COLUMNS)


def refresh_price_signals(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Compute indicators and signals for all bars and upsert them into the bar store at ``target``.

    Each symbol is recomputed from 420 calendar days before its first changed bar;
    over a fresh store that is the symbol's whole history.
    """
    ensure_checkpoint_dir(spark)
    target = target or work_dir(spark, "price_signals")
    bar_store.apply_batch(spark, target, bars(spark, base), history_days=indicators.HISTORY_DAYS)
    return bar_store.read_signals(spark, target)


def rank_clusters(spark: SparkSession, base: str, key: str = "return", direction: str = "asc") -> DataFrame:
    """Buy clusters with their return against the latest close, ordered for display."""
    m = mart(spark, base)
    clusters = analytics.insider_clusters(m, owners(spark, base), "buy", limit=None)
    returns = trades.cluster_returns(clusters, bars(spark, base)).select("symbol_norm", "week", "last_close", "return_pct", "below_cost")
    ranked = analytics.rank_clusters(clusters.join(returns, ["symbol_norm", "week"], "left"), key, direction)
    return ranked.select(
        "symbol_norm", "week", "filings", "insiders", "first_trade", "last_trade", "last_filing", "value",
        "implied_price", "last_close", "return_pct", "below_cost",
    )


def read_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bars of all staged bar files, with the file that sent each."""
    return reference_files.staged_price_bars(spark.read.parquet(catalog.table_path(base, "bar_file")))


def unpivot_price_panel(spark: SparkSession, base: str) -> DataFrame:
    """The vendor's wide price panel as one row per constituent and date."""
    panel = spark.read.parquet(catalog.table_path(base, "price_panel"))
    return reference_files.panel_price_bars(panel, catalog.read_table(spark, base, catalog.CONSTITUENT))


# Role that the cluster screen looks for unless told otherwise; it also matches "Director & Officer".
DEFAULT_SCREEN_ROLES = ("Officer",)


def screen_clusters(
    spark: SparkSession,
    base: str,
    side: str = "buy",
    start=None,
    end=None,
    min_filings: int = 2,
    sectors=(),
    roles=DEFAULT_SCREEN_ROLES,
    search: str | None = None,
    min_value=None,
    max_value=None,
    below_cost: bool = False,
    stored: str | None = None,
) -> DataFrame:
    """Clusters among the filings that pass all filters, with their return since and who took part.

    Filings that fail a filter count nowhere. With ``stored``, the mart is read from that folder."""
    o = owners(spark, base, stored)
    kept = analytics.filter_filings(mart(spark, base, stored), o, sectors, roles, search)
    found = analytics.insider_clusters(kept, o, side, start, end, min_filings, None, min_value, max_value)
    in_range = kept.filter(analytics.in_trade_range(start, end))
    people = analytics.annotate_clusters(found, in_range, o, side, DEFAULT_AS_OF).select("symbol_norm", "week", "has_ceo", "has_cfo")
    returns = trades.cluster_returns(found, bars(spark, base), below_cost).select("symbol_norm", "week", "last_close", "return_pct")
    keys = ["symbol_norm", "week"]
    return found.join(returns, keys).join(people, keys).select(
        *keys, "filings", "insiders", "value", "implied_price", "last_filing", "last_close", "return_pct", "has_ceo", "has_cfo"
    )


def cluster_backtest(spark: SparkSession, base: str, target: str | None = None, stored: str | None = None) -> DataFrame:
    """How stocks did one, three and six months after a buy cluster became public.

    Stores the returns at ``target`` with a summary per horizon beside them, and returns the former."""
    target = target or work_dir(spark, "cluster_backtest")
    clusters = analytics.insider_clusters(mart(spark, base, stored), owners(spark, base, stored), "buy", limit=None)
    constituents = catalog.read_table(spark, base, catalog.CONSTITUENT)
    returns = tables.rewrite_table(trades.cluster_backtest(clusters, constituents, bars(spark, base)), f"{target}/returns")
    tables.rewrite_table(trades.summarise_backtest(returns), f"{target}/summary")
    return returns


def price_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Constituents whose price history is missing, stale or has gaps."""
    return trades.price_coverage(catalog.read_table(spark, base, catalog.CONSTITUENT), bars(spark, base))


def export_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Export daily bars as JSON lines and as CSV, and constituents as JSON lines, and return what they hold.

    The CSV has only bars with all prices and a volume. Each export is read back from its files."""
    target = target or work_dir(spark, "exports")
    constituents = reference_files.constituents_for_export(catalog.read_table(spark, base, catalog.CONSTITUENT))
    exports = {
        "bars_jsonl": (clean_price_bars(spark, base), "jsonl"),
        "bars_csv": (clean_price_bars(spark, base, strict=True), "csv"),
        "constituents_jsonl": (constituents, "jsonl"),
    }
    columns = ["symbol", "date", "year", "open", "high", "low", "close", "volume", *reference_files.CONSTITUENT_COLUMNS[1:]]
    types = {f.name: f.dataType for df, _ in exports.values() for f in df.schema}
    parts = []
    for name, (df, fmt) in exports.items():
        reference_files.export_table(df, f"{target}/{name}", fmt)
        back = reference_files.read_export(spark, f"{target}/{name}", df.schema, fmt)
        held = [F.col(c) if c in back.columns else F.lit(None).cast(types[c]).alias(c) for c in columns]
        parts.append(back.select(F.lit(name).alias("export"), *held))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
