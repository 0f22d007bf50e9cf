"""Data-quality checks over raw and modelled filing tables.

Q1-Q3 return the violating rows; ``quality_report`` counts failures per check in
one aggregate per table, so a whole suite costs one scan of each table plus the
uniqueness aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formledger.functions import parse_number


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL; empty strings pass."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .filter(F.col("rows") > 1)
    )


def negative(column: str):
    return F.coalesce(parse_number(F.col(column)) < 0, F.lit(False))


def check_non_negative(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """One row per stored row and column whose text parses as a number below 0."""
    parts = [
        df.filter(negative(c)).select(*keys, F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    """``{check: column}`` -> one row per check with the count of NULLs, in one scan."""
    agg = df.agg(*[F.count_if(F.col(col).isNull()).cast("long").alias(name) for name, col in checks.items()])
    return _unpivot(agg, list(checks))


def negative_counts(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    agg = df.agg(*[F.count_if(negative(col)).cast("long").alias(name) for name, col in checks.items()])
    return _unpivot(agg, list(checks))


def duplicate_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """Number of distinct non-null values of ``column`` that occur more than once."""
    dup = check_unique(df, column).agg(F.count(F.lit(1)).cast("long").alias(name))
    return _unpivot(dup, [name])


def _unpivot(one_row: DataFrame, names: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").alias("failures")) for n in names]
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.check", "r.failures")


def report(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        F.col("failures").cast("long").alias("failures"),
    )


def enforce(report_df: DataFrame) -> DataFrame:
    """Raise if any check failed; return the report otherwise."""
    failed = report_df.filter(F.col("status") == "fail").select("check", "failures").collect()
    if failed:
        detail = ", ".join(f"{r['check']}={r['failures']}" for r in failed)
        raise RuntimeError(f"data checks failed: {detail}")
    return report_df
