"""Per-filing rollups of transaction lines and reporting owners.

All of them group by the accession number. ``line_rollup`` fuses the trade totals,
the trade date and the trade-type labels into one aggregation so the line table is
shuffled once; every aggregate here is combinable map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formledger.functions import digits_to_long, finite_or_null, strip_ws
from formledger.operators.dims import executive_role, line_facts

OPEN_MARKET_CODES = ["P", "S"]


def _side_sum(is_side: Column, value: Column) -> Column:
    # Lines off the side add 0; a matching line with a missing number adds nothing.
    return F.sum(F.when(is_side, value).otherwise(F.lit(0.0)))


def line_rollup(lines: DataFrame, repeated: bool = True) -> DataFrame:
    """One row per accession having any line: open-market totals, trade date, types.

    ``repeated`` says whether a whole row may come more than once; it counts once."""
    facts = line_facts(lines, repeated)
    ps = F.col("code").isin(OPEN_MARKET_CODES)
    acq = ps & (F.col("flag") == "A")
    disp = ps & (F.col("flag") == "D")
    notional = F.coalesce(finite_or_null(F.col("shares") * F.col("price")), F.lit(0.0))
    has_p = F.max(F.col("code") == "P")
    has_s = F.max(F.col("code") == "S")
    return facts.groupBy("accession_number").agg(
        F.count_if(ps).cast("long").alias("line_count"),
        F.coalesce(_side_sum(acq, F.col("shares")), F.lit(0.0)).alias("shares_acquired"),
        F.coalesce(_side_sum(disp, F.col("shares")), F.lit(0.0)).alias("shares_disposed"),
        F.coalesce(_side_sum(acq, notional), F.lit(0.0)).alias("value_acquired"),
        F.coalesce(_side_sum(disp, notional), F.lit(0.0)).alias("value_disposed"),
        F.coalesce(_side_sum(acq, F.col("value_owned")), F.lit(0.0)).alias("holdings_value_acquired"),
        F.coalesce(_side_sum(disp, F.col("value_owned")), F.lit(0.0)).alias("holdings_value_disposed"),
        F.max("shares_owned").alias("shares_owned"),
        F.min("line_date").alias("trade_date"),
        F.when(has_p & has_s, F.lit("Purchase, Sale"))
        .when(has_p, F.lit("Purchase"))
        .when(has_s, F.lit("Sale"))
        .alias("types"),
    )


def filing_trade_totals(lines: DataFrame) -> DataFrame:
    return line_rollup(lines).select(
        "accession_number",
        "line_count",
        "shares_acquired",
        "shares_disposed",
        "value_acquired",
        "value_disposed",
        "shares_owned",
    )


def filing_trade_date(lines: DataFrame) -> DataFrame:
    return line_rollup(lines).select("accession_number", "trade_date")


def filing_trade_types(lines: DataFrame) -> DataFrame:
    return line_rollup(lines).select("accession_number", "types")


def _sorted_join(values: Column, sep: str) -> Column:
    return F.nullif(F.array_join(F.array_sort(F.collect_set(values)), sep), F.lit(""))


def filing_owner_rollup(owners: DataFrame) -> DataFrame:
    """Per accession: distinct owner count, sorted names, titles and executive roles.

    The collected sets are bounded by the owners of one filing (a handful).
    """
    title = F.nullif(strip_ws(F.col("rptowner_title")), F.lit(""))
    role = executive_role(F.col("rptowner_title"), F.col("rptowner_relationship"))
    return owners.groupBy("accession_number").agg(
        F.count_distinct("rptownercik").cast("long").alias("owner_count"),
        _sorted_join(F.col("rptownername"), " | ").alias("names"),
        _sorted_join(title, " | ").alias("titles"),
        _sorted_join(role, ", ").alias("roles"),
    )


def mart_owner_rollup(owners: DataFrame) -> DataFrame:
    """Owner rollup keyed on the trimmed accession, counting owners by numeric CIK.

    ``owner_ciks`` keeps the filing's sorted distinct numeric owner CIKs, so queries
    that count insiders across filings (clusters) explode it instead of joining the
    owner table again. Its size is bounded by the owners of one filing.
    """
    title = F.nullif(strip_ws(F.col("rptowner_title")), F.lit(""))
    role = executive_role(F.col("rptowner_title"), F.col("rptowner_relationship"))
    return (
        owners.withColumn("accession_number", strip_ws(F.col("accession_number")))
        .groupBy("accession_number")
        .agg(
            F.array_sort(F.collect_set(digits_to_long(F.col("rptownercik")))).alias("owner_ciks"),
            _sorted_join(F.col("rptownername"), " | ").alias("owner_names"),
            _sorted_join(title, " | ").alias("owner_titles"),
            _sorted_join(role, ", ").alias("owner_roles"),
        )
        .withColumn("owner_count", F.size("owner_ciks").cast("long"))
    )
