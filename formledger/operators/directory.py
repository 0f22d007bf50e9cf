"""Free-text search over the combined stock and insider directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combined_directory(stocks: DataFrame, insiders: DataFrame) -> DataFrame:
    """Stocks (by ticker) then insiders (by upper name), with the text each is searched on."""
    s = stocks.select(
        F.lit(0).alias("kind_order"),
        F.lit("stock").alias("kind"),
        F.col("ticker").alias("key"),
        F.col("company").alias("label"),
        F.upper(F.concat_ws(" ", "ticker", "company", "sector")).alias("haystack"),
    )
    i = insiders.select(
        F.lit(1).alias("kind_order"),
        F.lit("insider").alias("kind"),
        F.col("name_upper").alias("key"),
        F.col("name").alias("label"),
        F.upper(F.concat_ws(" ", "name", "role", "title", "cik")).alias("haystack"),
    )
    return s.unionByName(i)


def search_directory(directory: DataFrame, text: str | None, limit: int | None = None) -> DataFrame:
    """Entries containing any upper-cased term, or every entry without terms, in directory
    order; ``limit`` keeps only the first ones."""
    terms = [t.upper() for t in (text or "").split() if t.strip()]
    rows = directory
    if terms:
        hit = F.lit(False)
        for t in terms:
            hit = hit | F.col("haystack").contains(F.lit(t))
        rows = rows.filter(hit)
    found = rows.orderBy("kind_order", "key")
    return (found if limit is None else found.limit(limit)).select("kind", "key", "label")
