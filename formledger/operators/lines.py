"""Line-level views joined to their issuer: value per line, per flag and per issuer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formledger.functions import parse_number
from formledger.operators.dims import dim_submission

FLAGS = ["A", "D"]


def lines_with_issuer(lines: DataFrame, submissions: DataFrame) -> DataFrame:
    """Acquired or disposed lines (any code) with their issuer and value shares x price."""
    issuers = dim_submission(submissions).select("accession_number", "issuername")
    shares = F.coalesce(parse_number(F.col("trans_shares")), F.lit(0.0))
    price = F.coalesce(parse_number(F.col("trans_pricepershare")), F.lit(0.0))
    return (
        lines.filter(F.col("trans_acquired_disp_cd").isin(FLAGS))
        .join(issuers, "accession_number")
        .select(
            "accession_number",
            "nonderiv_trans_sk",
            "issuername",
            F.col("trans_acquired_disp_cd").alias("flag"),
            (shares * price).alias("trans_value"),
        )
    )


def acquired_disposed_counts(joined: DataFrame) -> DataFrame:
    return joined.groupBy("flag").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def issuer_value_pivot(joined: DataFrame) -> DataFrame:
    """Total line value per issuer with acquired and disposed side by side, zero-filled."""
    pivoted = joined.filter(F.col("issuername").isNotNull()).groupBy("issuername").pivot("flag", FLAGS).sum("trans_value")
    return pivoted.select(
        "issuername",
        F.coalesce(F.col("A"), F.lit(0.0)).alias("acquired"),
        F.coalesce(F.col("D"), F.lit(0.0)).alias("disposed"),
    )


def top_issuers(pivot: DataFrame, k: int = 10) -> DataFrame:
    """Per side, the k issuers with the largest value (ties by name)."""
    long = pivot.select(
        "issuername",
        F.explode(
            F.array(
                F.struct(F.lit("A").alias("side"), F.col("acquired").alias("value")),
                F.struct(F.lit("D").alias("side"), F.col("disposed").alias("value")),
            )
        ).alias("r"),
    ).select("r.side", "issuername", "r.value")
    w = Window.partitionBy("side").orderBy(F.col("value").desc(), F.col("issuername"))
    return long.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= k)
