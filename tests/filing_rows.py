"""Small filing tables for the tests; all of their rows are made up."""

from pyspark.sql import DataFrame, SparkSession

from formledger import catalog


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of one raw table; fields that a row doesn't name are null."""
    names = catalog.columns(name)
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], catalog.SCHEMAS[name])


def filing(accession: str, symbol: str, traded: str, owners=("1",), code: str = "P", shares: str = "10", price: str = "2", role: str = "Director", **submission) -> dict[str, list[dict]]:
    """One filing with a single trade: its rows by raw table. Purchases acquire and sales dispose."""
    flag = "A" if code == "P" else "D"
    line = {"nonderiv_trans_sk": "1", "trans_date": traded, "trans_code": code, "trans_shares": shares, "trans_pricepershare": price, "trans_acquired_disp_cd": flag}
    return {
        catalog.SUBMISSION: [{"accession_number": accession, "issuertradingsymbol": symbol, "issuercik": "0", "filing_date": traded, "document_type": "4", **submission}],
        catalog.OWNER: [{"accession_number": accession, "rptownercik": o, "rptownername": f"OWNER {o}", "rptowner_relationship": role} for o in owners],
        catalog.LINE: [{"accession_number": accession, **line}],
    }


def write_folder(spark: SparkSession, base: str, filings: list[dict], constituents: dict[str, str], **others: list[dict]) -> str:
    """A job folder with the filings, the constituents (symbol: sector) and rows of other tables."""
    rows = {name: [r for f in filings for r in f[name]] for name in catalog.FILING_TABLES}
    rows[catalog.CONSTITUENT] = [{"symbol": s, "gics_sector": sector, "cik": str(i + 1000)} for i, (s, sector) in enumerate(constituents.items())]
    for name, held in (rows | others).items():
        table(spark, name, held).coalesce(1).write.mode("overwrite").parquet(catalog.table_path(base, name))
    return base
