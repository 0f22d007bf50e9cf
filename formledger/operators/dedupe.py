"""One row per key, preferring the latest archive year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_latest(df: DataFrame, keys: Sequence[str], order_col: str = "year") -> DataFrame:
    """Keep one row per ``keys``: the highest ``order_col`` (NULL lowest), ties by the
    smallest remaining columns, so the result is deterministic.

    Written as an aggregate of ``min(struct(...))`` rather than a window, so Spark
    combines duplicates map-side before the shuffle on the key.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not in table: {missing}")
    rest = [c for c in df.columns if c not in keys]
    ranked = [c for c in rest if c != order_col]
    parts = []
    if order_col in df.columns:
        parts.append((-F.coalesce(F.col(order_col).cast("long"), F.lit(-1))).alias("__rank"))
    parts += [F.col(c) for c in ranked]
    if order_col in df.columns:
        parts.append(F.col(order_col))
    if not parts:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest]).select(*df.columns)
