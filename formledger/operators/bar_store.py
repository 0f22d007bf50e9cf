"""The stored bar table: raw bars merged by (symbol, date) and their signals.

Layout under one folder: ``raw`` holds the latest raw bar per (symbol, date) and
``signals`` the indicators and entry signal per bar, both partitioned by year.

A batch of new or re-sent bars is merged into ``raw`` by rewriting only the year
partitions it touches. Each touched symbol's signals are then recomputed from
its first changed date on. The EMA has unbounded memory, so those signals are
computed from the symbol's whole stored history (bounded: one row per trading
day); the stored table therefore always equals a recomputation over everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.operators import indicators
from formledger.operators.upkeep import upsert
from formledger.sources import tables

RAW_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "loaded_at"]
KEYS = ["symbol", "date"]


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date").cast("long"))


def merge_raw(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The merged raw rows of the years the batch touches (latest ``loaded_at`` wins)."""
    incoming = batch.select(*RAW_COLUMNS)
    if stored is None:
        return _with_year(upsert(incoming.limit(0), incoming, KEYS, "loaded_at"))
    # Distinct calendar years of the batch: a handful of rows by construction.
    years = incoming.select(F.year("date").cast("long").alias("year")).distinct()
    scope = stored.join(F.broadcast(years), "year", "left_semi").select(*RAW_COLUMNS)
    return _with_year(upsert(scope, incoming, KEYS, "loaded_at"))


def apply_batch(spark: SparkSession, store: str, batch: DataFrame, history_days: int | None = None) -> None:
    """Merge a batch of raw bars and refresh the signals of the symbols it touches.

    Signals are recomputed from each touched symbol's first changed date on. With
    ``history_days`` the indicators start from that many calendar days before it
    (the EMA then depends on that start); without it, from the symbol's whole
    stored history, so the store always equals a recomputation over everything.
    """
    raw_path, sig_path = f"{store}/raw", f"{store}/signals"
    batch = batch.select(*RAW_COLUMNS).checkpoint(eager=True)
    stored_raw = tables.read_or_none(spark, raw_path)
    tables.rewrite_partitions(merge_raw(stored_raw, batch), raw_path, ["year"])

    # One row per symbol the batch touches; broadcast only behind a row-count check.
    first_changed = batch.groupBy("symbol").agg(F.min("date").alias("first_changed"))
    stored_bars = spark.read.parquet(raw_path)
    if history_days is None:
        history = stored_bars.join(first_changed, "symbol", "left_semi")
    else:
        start = F.date_sub("first_changed", history_days)
        history = stored_bars.join(first_changed, "symbol").filter(F.col("date") >= start).drop("first_changed")
    fresh = (
        indicators.indicators(history)
        .join(first_changed, "symbol")
        .filter(F.col("date") >= F.col("first_changed"))
    )
    fresh = _with_year(fresh).checkpoint(eager=True)
    kept_fresh = fresh.filter(indicators.has_prices()).select(*indicators.SIGNAL_COLUMNS, "year")
    stored_sig = tables.read_or_none(spark, sig_path)
    if stored_sig is None:
        tables.write_table(kept_fresh, sig_path, partition_by=["year"])
        return
    years = fresh.select("year").distinct()
    untouched = (
        stored_sig.join(F.broadcast(years), "year", "left_semi")
        .join(fresh.select(*KEYS), KEYS, "left_anti")
        .select(*indicators.SIGNAL_COLUMNS, "year")
    )
    tables.rewrite_partitions(untouched.unionByName(kept_fresh), sig_path, ["year"])


def read_signals(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/signals").select(*indicators.SIGNAL_COLUMNS)
