"""A store of token ids: shards of consecutive documents, each one wavelet matrix.

The store is a folder of Parquet files. A row is one shard: its documents' ids and
lengths, and the bit planes of all their token ids. Spark's writer commits the files, so a
lost executor leaves no half-written shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm.tables import map_batches
from formledger.llm.wavelet import WaveletMatrix
from formledger.llm.word_codes import worker_codes

#: A shard ends with the document that brings it to so many tokens.
SHARD_TOKENS = 1 << 21

_SHARD = "part int, before long, doc_ids array<long>, lengths array<long>, n_tokens long, planes binary"


def write_tokens(docs: DataFrame, model: str, path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the store to ``path``, in ascending doc_id order.

    ``model`` is the content of a tokenizers JSON file; ``end_id`` closes every document, so
    null and empty texts have one token. Rows with the same doc_id are ordered by their
    text, a null doc_id comes first, and other columns are ignored.
    ``before`` in a row counts the tokens of the same task's earlier shards."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = worker_codes(shared.value)
        end = np.array([end_id], dtype=codes.dtype).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), dtype=codes.dtype)
            lengths = [len(h) // codes.dtype.itemsize for h in held]
            values = [part], [before], [doc_ids], [lengths], [len(ids)], [WaveletMatrix.build(ids).to_bytes()]
            kinds = pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=[f.split()[0] for f in _SHARD.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                held.append(codes.encode(text.as_py()) + end)
                size += len(held[-1])
                if size >= SHARD_TOKENS * codes.dtype.itemsize:
                    yield row()
                    before += size // codes.dtype.itemsize
                    doc_ids, held, size = [], [], 0
        if held:
            yield row()

    # The hash spreads one id with very many rows over several tasks.
    order = [F.col("doc_id"), F.xxhash64("text"), F.col("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    ordered.mapInArrow(shards, _SHARD).write.mode("errorifexists").option("compression", "zstd").parquet(path)


def _part_starts(shards: DataFrame) -> dict[int, int]:
    """Tokens before each writing task's first shard: one number for each of those tasks."""
    totals = sorted((r["part"], r["n"]) for r in shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    return dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0)))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) for each stored document; ``start`` counts all tokens before it."""
    return map_documents(spark, path, "doc_id long, start long, ids array<int>", lambda: lambda docs: docs)


def map_documents(spark: SparkSession, path: str, schema: str, make_convert: Callable[[], Callable[[dict], dict]]) -> DataFrame:
    """Turn the stored documents into other columns in the tasks that read them.

    The ids then needn't leave the task. As in ``map_batches``, ``make_convert`` runs once a task;
    its function gets the columns of ``read_documents`` by name, for many documents at a time."""
    shards = spark.read.parquet(path)
    starts = _part_starts(shards)

    def make():
        convert = make_convert()

        def documents(batch: pa.RecordBatch) -> dict:
            """Whole columns at a time; only shards are visited one by one."""
            lengths = batch["lengths"].flatten().to_numpy()
            offsets = np.concatenate(([0], np.cumsum(lengths)))
            shard = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(batch["lengths"]).to_numpy())
            first = offsets[np.searchsorted(shard, np.arange(len(batch)))]
            before = np.array([starts[part] for part in batch["part"].to_pylist()], dtype=np.int64) + batch["before"].to_numpy()
            ids = [WaveletMatrix.from_bytes(planes.as_buffer()).ids().view(np.int32) for planes in batch["planes"]]
            docs = {
                "doc_id": batch["doc_ids"].flatten(),
                "start": (before - first)[shard] + offsets[:-1],
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate([np.empty(0, np.int32), *ids])),
            }
            return convert(docs)

        return documents

    return map_batches(shards.drop("n_tokens"), schema, make)


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often an id occurs in the store, counted on the bit planes alone."""

    def make():
        return lambda batch: {"n": pa.array([WaveletMatrix.from_bytes(p).count(token) for p in batch.column(0).to_pylist()], pa.int64())}

    counts = map_batches(spark.read.parquet(path).select("planes"), "n long", make)
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(place): every place of an id in the store, counted over all its tokens."""
    shards = spark.read.parquet(path)
    starts = _part_starts(shards)

    def make():
        def places(batch: pa.RecordBatch) -> dict:
            found = [starts[r["part"]] + r["before"] + WaveletMatrix.from_bytes(r["planes"]).places(token) for r in batch.to_pylist()]
            return {"place": pa.array(np.concatenate([np.empty(0, np.int64), *found]), pa.int64())}

        return places

    return map_batches(shards.select("part", "before", "planes"), "place long", make)
