"""Quarterly bulk archives (``{year}q{n}_form345.zip``) and tab-separated filing extracts.

The first line of an extract names its fields. Lines end in a line feed and fields are
parted by tabs; quote marks are plain text. Lines with more or fewer fields than their own
file's header are dropped, as are blank ones.
"""

from __future__ import annotations

import io
import logging
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger import catalog

log = logging.getLogger(__name__)

HEADER_START = "ACCESSION_NUMBER"
# Extracts of an archive that are loaded, by raw table.
EXTRACTS = {catalog.SUBMISSION: "SUBMISSION", catalog.OWNER: "REPORTINGOWNER", catalog.LINE: "NONDERIV_TRANS"}
# One field has two spellings across archive vintages.
FIELD_ALIASES = {"form3_holdings_reported": "form3_holding_reported"}

# Bytes of an extract that are unzipped and handed to Spark at a time.
CHUNK_BYTES = 8 << 20

LINE_SCHEMA = "source string, extract string, header string, line string"


def _batch(source: str, extract: str, header: str | None, lines: list[str | None]) -> pa.RecordBatch:
    same = [pa.repeat(pa.scalar(value, pa.string()), len(lines)) for value in (source, extract, header)]
    return pa.RecordBatch.from_arrays([*same, pa.array(lines, pa.string())], names=["source", "extract", "header", "line"])


def _extract_lines(source: str, extract: str, file: io.BufferedIOBase) -> Iterator[pa.RecordBatch]:
    """The lines after the first one, each with the first; bytes that aren't UTF-8 are replaced."""
    header = file.readline().decode("utf-8", "replace").rstrip("\n")
    ending = "\r" if header.endswith("\r") else ""
    while lines := file.readlines(CHUNK_BYTES):
        yield _batch(source, extract, header.removesuffix(ending), [line.decode("utf-8", "replace").removesuffix("\n").removesuffix(ending) for line in lines])


def archive_lines(archives: DataFrame) -> DataFrame:
    """(source, extract, header, line) of zip archives (file_name, content), each opened once.

    An extract that an archive lacks gives one row without header and line. Archives that
    can't be read fail the job."""

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                try:
                    archive = zipfile.ZipFile(pa.BufferReader(content.as_buffer()))
                except zipfile.BadZipFile as exc:
                    raise ValueError(f"corrupt archive {name}") from exc
                for extract in EXTRACTS.values():
                    if f"{extract}.tsv" not in archive.namelist():
                        yield _batch(name.as_py(), extract, None, [None])
                        continue
                    with archive.open(f"{extract}.tsv") as file:
                        yield from _extract_lines(name.as_py(), extract, io.BufferedReader(file, CHUNK_BYTES))

    return archives.select("file_name", "content").mapInArrow(unzip, LINE_SCHEMA)


def warn_of_absent_extracts(lines: DataFrame) -> int:
    """Log each extract that an archive lacks, and return their number."""
    absent = lines.where("header IS NULL").select("source", "extract").orderBy("source", "extract")
    count = 0
    for row in absent.toLocalIterator():
        log.warning("%s has no %s.tsv", row["source"], row["extract"])
        count += 1
    return count


def table_rows(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The source and the named columns of lines that carry their header.

    A column is null where the file has no such field, and ``''`` where the field is empty."""
    names = F.transform(F.split(F.lower("header"), "\t", -1), F.trim)
    fields = F.split("line", "\t", -1)
    whole = lines.where(F.col("line").rlike(r"\S")).select("source", names.alias("names"), fields.alias("fields"))
    whole = whole.where(F.size("fields") == F.size("names"))

    def field(name: str) -> Column:
        return F.get("fields", F.nullif(F.array_position("names", name), F.lit(0)).cast("int") - 1)

    def column(name: str) -> Column:
        return F.coalesce(field(name), field(FIELD_ALIASES[name])) if name in FIELD_ALIASES else field(name)

    return whole.select("source", *[column(c).alias(c) for c in columns])


def with_archive_year(rows: DataFrame) -> DataFrame:
    """The rows stamped with the year that their archive's name begins with."""
    year = F.regexp_extract(F.substring_index("source", "/", -1), r"^([0-9]{4})q[1-4]", 1)
    return rows.withColumn("year", F.nullif(year, F.lit("")).cast("long")).drop("source")


def read_filing_tsv(spark: SparkSession, paths, columns: Sequence[str], year: int | None = None) -> DataFrame:
    """Read TSV extracts; each file's own header names its fields; stamp the load ``year``."""
    lines = spark.read.option("lineSep", "\n").text(paths)
    lines = lines.select(F.input_file_name().alias("source"), F.regexp_replace("value", r"\r$", "").alias("line"))
    # Files are read in parts, so the header is found by its first field and joined to the other lines.
    is_header = F.upper("line").startswith(HEADER_START) | F.upper("line").contains(f"\t{HEADER_START}")
    headers = lines.where(is_header).groupBy("source").agg(F.min("line").alias("header"))
    return table_rows(lines.where(~is_header).join(headers, "source"), columns).withColumn("year", F.lit(year).cast("long")).drop("source")


def read_bulk_archives(spark: SparkSession, paths, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows of one raw table from archive files; the archive year comes from their names."""
    files = spark.read.format("binaryFile").load(paths).select(F.col("path").alias("file_name"), "content")
    lines = archive_lines(files).where(F.col("extract") == EXTRACTS[table])
    return with_archive_year(table_rows(lines, columns))
