"""Constituent lists, company ticker files, price bar files and exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formledger.functions import finite_or_null, sanitize_long, strip_ws, upper_trim

CONSTITUENT_COLUMNS = [
    "symbol", "security", "gics_sector", "gics_sub_industry", "headquarters_location", "date_added", "cik", "founded",
]


def snake(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_constituents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quoted CSV with a header -> eight trimmed snake-case text columns; blank symbols dropped."""
    raw = spark.read.option("header", "true").option("escape", '"').option("inferSchema", "false").csv(path)
    raw = raw.toDF(*[snake(c) for c in raw.columns])
    cols = [F.coalesce(strip_ws(F.col(c)), F.lit("")).alias(c) if c in raw.columns else F.lit("").alias(c) for c in CONSTITUENT_COLUMNS]
    out = raw.select(*cols).filter(F.col("symbol") != "")
    if out.isEmpty():
        raise ValueError(f"no constituent rows with a symbol in {path}")
    return out


TICKER_SCHEMA = "cik_str long, ticker string, title string"


def read_company_tickers(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a ticker file (one JSON object of objects) to ``cik_str, ticker, title``.

    Parsed in two steps, so one non-object value does not void the whole file;
    non-object values are skipped and missing fields become ``""``.
    """
    doc = spark.read.option("wholetext", "true").text(path)
    entries = doc.select(F.explode(F.from_json("value", "map<string,string>")).alias("k", "v"))
    objects = entries.filter(strip_ws(F.col("v")).startswith("{"))
    parsed = objects.select(F.from_json("v", TICKER_SCHEMA).alias("t"))
    return parsed.select(
        F.col("t.cik_str").alias("cik_str"),
        F.coalesce(F.col("t.ticker"), F.lit("")).alias("ticker"),
        F.coalesce(F.col("t.title"), F.lit("")).alias("title"),
    )


STAGED_BAR = (
    "symbol string, date date, year bigint, open double, high double, low double, close double, volume bigint, "
    "SMA200 double, pre_signal bigint, MACD_12_26_9 double, MACDs_12_26_9 double, MACDh_12_26_9 double"
)


def staged_price_bars(files: DataFrame) -> DataFrame:
    """Every bar of staged JSON-lines files (file_name, modified_at, text), with its file's name and time.

    The types are fixed, so a column that is null in a whole file keeps its type; absent fields are null."""
    lines = files.select("file_name", "modified_at", F.explode(F.split("text", "\n")).alias("line"))
    bars = lines.filter(strip_ws(F.col("line")) != "").withColumn("bar", F.from_json("line", STAGED_BAR))
    return bars.select("bar.*", F.col("file_name").alias("source_file"), "modified_at")


def panel_price_bars(panel: DataFrame, constituents: DataFrame) -> DataFrame:
    """One row per constituent and date of a vendor's panel (bar_date, and quotes as a list of structs).

    Vendors write class shares with a hyphen, the index with a dot. NaN and infinite values become null."""
    symbol = upper_trim(F.col("symbol"))
    symbols = constituents.select(symbol.alias("symbol")).filter(F.col("symbol") != "").distinct()
    quotes = panel.select(F.col("bar_date").alias("date"), F.explode("quotes").alias("q"))
    found = quotes.join(symbols, F.col("q.ticker") == F.translate("symbol", ".", "-"))
    value = {f.lower(): finite_or_null(F.col(f"q.{f}")) for f in PANEL_FIELDS}
    return found.select("symbol", "date", *[(sanitize_long(v) if k == "volume" else v.cast("double")).alias(k) for k, v in value.items()])


PANEL_FIELDS = ["Open", "High", "Low", "Close", "Volume"]


# Values keep quotes, commas and line breaks, and an empty text differs from a missing one.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


EMPTY = "\u0001empty"


def export_table(df: DataFrame, path: str, fmt: str = "jsonl") -> None:
    """Write a new folder of JSON lines with explicit nulls, or of CSV files with a header each.

    NaN and infinite numbers become nulls, which other tools read alike."""
    clean = df.select(
        *[finite_or_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
          for f in df.schema.fields]
    )
    if fmt == "jsonl":
        clean.write.option("ignoreNullFields", "false").json(path)
    elif fmt == "csv":
        clean.write.options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")


def read_export(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "jsonl") -> DataFrame:
    """Read an export back under the types that it was written from."""
    if fmt == "csv":
        # Spark reads an empty text as a missing one, so it gets a name of its own on the way in.
        back = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=EMPTY).csv(path)
        return back.replace(EMPTY, "", [f.name for f in schema if isinstance(f.dataType, T.StringType)])
    return spark.read.schema(schema).json(path)


def constituents_for_export(constituents: DataFrame) -> DataFrame:
    """Constituents with a symbol, repeats kept: all columns trimmed, missing text ``''``. Having none is an error."""
    clean = constituents.select(*[F.coalesce(strip_ws(F.col(c)), F.lit("")).alias(c) for c in CONSTITUENT_COLUMNS])
    clean = clean.filter(F.col("symbol") != "")
    if clean.isEmpty():
        raise ValueError("the constituent list has no rows with a symbol")
    return clean
