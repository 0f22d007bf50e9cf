"""Reading the input tables, keeping intermediate results, and choosing labelled rows."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.session import work_dir


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the Parquet table ``name`` in the folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet").select(*columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then start from files that outlive a lost executor, instead of
    computing the result again."""
    path = work_dir(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give back to the system what a task has freed.

    Python workers outlive their tasks, and would otherwise hold it beside the next stage's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_batches(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], dict | None]]) -> DataFrame:
    """Turn each Arrow batch into columns. ``make`` runs once a task and returns the
    function for its batches; that returns the values by column name, or None for no rows."""
    names = [f.split()[0] for f in schema.split(", ")]  # fields are parted by a comma and a space

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            columns = convert(batch)
            if columns is not None:
                yield pa.RecordBatch.from_arrays([pa.array(columns[n]) if not isinstance(columns[n], pa.Array) else columns[n] for n in names], names=names)
        del convert
        release_memory()

    return df.mapInArrow(run, schema)


def remainder(doc_id: Column, parts: int) -> Column:
    """The part, from 0, that a document belongs to when documents are split by id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of up to ``rows`` labelled documents, to fit a classifier on.

    ``labels`` has doc_id and ``label`` (0 or 1). The choice follows a hash of the id, so it
    is the same in every run and spread over the table. At most ``rows`` ids are broadcast,
    and one text is kept for each id, however often the id is repeated."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    known = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    found = known.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
    return found.select("text", F.col("label").cast("int").alias("label"))


def different_labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of up to ``rows`` different labelled texts, each once however many documents have it.

    Otherwise a text with many copies would outweigh all others in a classifier that counts
    documents. A text takes the label that most of its documents have, or 1 if as many have
    either. As in ``labelled_texts``, one text is used for each id, and the choice is the same in every run."""
    named = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    known = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where(F.col("text").isNotNull())
    chosen = (
        known.groupBy("doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
        .join(named, "doc_id")
        .groupBy("text_hash")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .orderBy("text_hash")
        .limit(rows)
    )
    found = known.join(F.broadcast(chosen), "text_hash").groupBy("text_hash").agg(F.min("text").alias("text"), F.max("label").alias("label"))
    return found.select("text", "label")
