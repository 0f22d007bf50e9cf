"""Table upkeep: load audits, purges, high-water marks, alignment checks and upserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formledger.functions import parse_sec_date, strip_ws
from formledger.operators.dedupe import dedupe_latest

# Keys of the raw filing tables.
FILING_KEYS = {
    "form_submission": ["accession_number"],
    "form_owner": ["accession_number", "rptownercik"],
    "form_line": ["accession_number", "nonderiv_trans_sk"],
}
# Fallback start dates of the incremental loads when a table is empty.
FILINGS_FALLBACK = dt.date(2026, 1, 1)
BARS_FALLBACK = dt.date(2023, 1, 1)


def keyed_dedupe(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into (kept rows, one per non-null key, latest year first) and rejected NULL-key rows."""
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    return dedupe_latest(df.filter(has_key), keys), df.filter(~has_key)


def load_counts(name: str, rows_in: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows_in``, ``keys`` and ``duplicates_dropped`` of one table's load as one row.

    The two counts are scalar subqueries, so no join is needed to put them side by side.
    """
    n_in = rows_in.agg(F.count(F.lit(1))).scalar()
    n_keys = kept.agg(F.count(F.lit(1))).scalar()
    return (
        rows_in.sparkSession.range(1)
        .select(F.lit(name).alias("table"), n_in.cast("long").alias("rows_in"), n_keys.cast("long").alias("keys"))
        .withColumn("duplicates_dropped", F.col("rows_in") - F.col("keys"))
    )


def filing_year_accessions(submissions: DataFrame, year: int) -> DataFrame:
    """Accessions whose filing date (ISO or DD-MON-YYYY only) falls in ``year``."""
    filed = parse_sec_date(F.col("filing_date"), profile="short")
    return submissions.filter(F.year(filed) == year).select("accession_number").distinct()


def purge_counts(tables: dict[str, DataFrame], year: int) -> DataFrame:
    """Rows per raw table a purge of ``year`` deletes and leaves (all duplicates count)."""
    doomed = filing_year_accessions(tables["form_submission"], year)
    parts = []
    for name in ("form_line", "form_owner", "form_submission"):
        df = tables[name]
        flagged = df.join(doomed.withColumn("__doomed", F.lit(True)), "accession_number", "left")
        parts.append(
            flagged.agg(
                F.count_if(F.col("__doomed").isNotNull()).cast("long").alias("rows_deleted"),
                F.count_if(F.col("__doomed").isNull()).cast("long").alias("rows_left"),
            ).select(F.lit(name).alias("table"), "rows_deleted", "rows_left")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def purged(table: DataFrame, doomed: DataFrame) -> DataFrame:
    return table.join(doomed, "accession_number", "left_anti")


def load_audit(submissions: DataFrame, owners: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Submission rows, accessions, and owner and line rows joined to them, for a filing-date range.

    Child counts follow inner-join multiplicity (a duplicated submission multiplies
    them) but are computed from per-accession counts, so no row-level fan-out happens.
    """
    filed = parse_sec_date(F.col("filing_date"), profile="short")
    in_range = submissions.filter(filed.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    per_acc = in_range.groupBy("accession_number").agg(F.count(F.lit(1)).alias("n"))
    totals = per_acc.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("submission_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_accessions"),
    )

    def child_rows(child: DataFrame):
        c = child.groupBy("accession_number").agg(F.count(F.lit(1)).alias("m"))
        return per_acc.join(c, "accession_number").agg(F.coalesce(F.sum(F.col("n") * F.col("m")), F.lit(0))).scalar()

    return totals.select(
        "submission_rows",
        F.col("distinct_accessions"),
        child_rows(owners).cast("long").alias("owner_rows"),
        child_rows(lines).cast("long").alias("line_rows"),
    )


def next_load_window(submissions: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """High-water marks: from the latest stored date (inclusive) to the day before ``as_of``."""
    as_of_d = F.lit(as_of).cast("date")
    filings = submissions.agg(
        F.coalesce(F.max(parse_sec_date(F.col("filing_date"))), F.lit(FILINGS_FALLBACK)).alias("start")
    ).select(F.lit("filings").alias("feed"), "start")
    bar_mark = bars.agg(F.coalesce(F.max("date"), F.lit(BARS_FALLBACK)).alias("start")).select(
        F.lit("bars").alias("feed"), "start"
    )
    return filings.unionByName(bar_mark).withColumn("end", F.date_sub(as_of_d, 1))


def table_freshness(tables: dict[str, DataFrame], load_time_column: str = "loaded_at") -> DataFrame:
    """Row count and latest load time per table (NULL where a table has no load time)."""
    parts = []
    for name, df in tables.items():
        last = F.max(load_time_column) if load_time_column in df.columns else F.lit(None).cast("timestamp")
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows"), last.alias("last_loaded")).select(
            F.lit(name).alias("table"), "rows", "last_loaded"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accession_alignment(submissions: DataFrame, owners: DataFrame, lines: DataFrame) -> DataFrame:
    """Submissions without owners (error) or without lines (warning), with their filing month."""
    acc = strip_ws(F.col("accession_number"))
    subs = (
        submissions.select(acc.alias("accession_number"), F.date_format(parse_sec_date(F.col("filing_date")), "yyyy-MM").alias("month"))
        .filter(F.col("accession_number") != "")
        .groupBy("accession_number")
        .agg(F.min("month").alias("month"))
    )

    def present(df: DataFrame) -> DataFrame:
        return df.select(acc.alias("accession_number")).filter(F.col("accession_number") != "")

    errors = subs.join(present(owners), "accession_number", "left_anti").withColumn("severity", F.lit("error"))
    warnings = subs.join(present(lines), "accession_number", "left_anti").withColumn("severity", F.lit("warning"))
    return errors.unionByName(warnings).select("accession_number", "severity", "month")


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing from a batch is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Merge ``updates`` into ``stored``: per key the row with the largest ``order_col`` wins.

    Replaying the same batch changes nothing. Rows tied on ``order_col`` are ranked by their
    remaining columns, so the winner never depends on row order. Both sides are read once and
    combine before the shuffle on the key.
    """
    cols = [order_col, *[c for c in stored.columns if c not in keys and c != order_col]]
    best = stored.unionByName(updates).groupBy(*keys).agg(F.max(F.struct(*cols)).alias("__r"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__r.{c}").alias(c) for c in stored.columns])
