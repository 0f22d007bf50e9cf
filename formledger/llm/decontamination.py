"""Finding passages of benchmark items in documents, by a prefix-filtered join.

Every ``window`` consecutive words of an item are one window. A document has a window only
if it has all of the window's shingles (runs of up to three words), so it is enough to look
for the window's rarest one, as counted over all documents. Where a document has it, its
place in the window bounds where the whole window would stand; there, all words are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formledger.llm.bits import bit_table, may_have
from formledger.llm.tables import map_batches, stored
from formledger.llm.words import ALPHANUMERIC, Words, blocks, hash_words, shingles

SHINGLE = 3


def _windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words, shingles): the word hashes of each window and its shingles in order."""

    def make():
        def cut(batch: pa.RecordBatch) -> dict:
            ids, runs, parts = [], [], []
            words = hash_words(batch.column(1).to_pylist(), ALPHANUMERIC)
            for item, a, b in zip(batch.column(0).to_pylist(), words.bounds[:-1], words.bounds[1:]):
                size = min(window, b - a)
                for start in range(a, b - size + 1) if size else ():
                    run = words.hashes[start : start + size]
                    ids.append(item)
                    runs.append(run.view(np.int64))
                    parts.append(shingles(run, min(SHINGLE, size)).view(np.int64))
            kind = pa.list_(pa.int64())
            return {"item_id": pa.array(ids, pa.int64()), "words": pa.array(runs, kind), "shingles": pa.array(parts, kind)}

        return cut

    return map_batches(items.select("item_id", "text"), "item_id long, words array<long>, shingles array<long>", make).distinct()


def _found(words: Words, table: np.ndarray, widths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of one text that may be in the table, and the word at which each begins."""
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    for width in widths:
        runs = shingles(words.hashes, width)
        at = np.flatnonzero(may_have(table, runs))
        at = at[text[at] == text[at + width - 1]]
        hashes.append(runs[at])
        places.append(at)
    return np.concatenate(hashes), np.concatenate(places)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items, text_hash) for each row of ``docs`` (doc_id, text).

    ``items`` has item_id and text. Words are runs of ASCII letters and digits and characters
    beyond ASCII, lower-cased from A to Z. An item of fewer words than ``window`` is one window;
    one without words is none. ``n_hit`` counts the document's words inside any window's
    occurrence, ``items`` lists the items with such windows as sorted strings, and ``text_hash`` is
    Spark's xxhash64 of the text. Null and empty texts have no words; repeated rows each get a
    result; other columns are ignored."""
    spark = docs.sparkSession
    windows = stored(_windows(items, window).withColumn("id", F.monotonically_increasing_id()), "decontamination")
    widths = sorted(r["width"] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("width")).distinct().collect())
    each = windows.select("id", F.posexplode("shingles").alias("offset", "shingle"))
    wanted = spark.sparkContext.broadcast(bit_table(each, F.col("shingle")))

    def make_counts():
        def count(batch: pa.RecordBatch) -> dict:
            found = [_found(hash_words(texts, ALPHANUMERIC), wanted.value, widths)[0] for _, texts in blocks(batch.column(0).to_pylist())]
            values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            return {"shingle": pa.array(values.view(np.int64)), "n": pa.array(counts.astype(np.int64))}

        return count

    counts = map_batches(docs.select("text"), "shingle long, n long", make_counts).groupBy("shingle").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document has can't occur.
    rarest = each.join(counts, "shingle", "left").groupBy("id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("r"))
    prefixes = stored(rarest.where("r.n > 0").join(windows, "id").select("item_id", "words", "r.offset", "r.shingle"), "decontamination")
    rare = spark.sparkContext.broadcast(bit_table(prefixes, F.col("shingle")))

    def make_places():
        around = np.arange(1 - window, window)

        def find(batch: pa.RecordBatch) -> dict:
            sizes, rows = [], []
            for _, texts in blocks(batch.column(3).to_pylist()):
                words = hash_words(texts, ALPHANUMERIC)
                sizes.append(np.diff(words.bounds))
                hashes, at = _found(words, rare.value, widths)
                text = np.searchsorted(words.bounds, at, side="right") - 1
                near = at[:, None] + around
                inside = (near >= words.bounds[text][:, None]) & (near < words.bounds[text + 1][:, None])
                near = np.where(inside, words.hashes[np.clip(near, 0, max(0, len(words.hashes) - 1))] if len(at) else np.uint64(0), np.uint64(0))
                for t in range(len(texts)):
                    mine = text == t if len(at) else slice(0, 0)
                    rows.append([{"shingle": h, "at": p, "near": n} for h, p, n in zip(hashes[mine].view(np.int64).tolist(), (at[mine] - words.bounds[t]).tolist(), near[mine].view(np.int64).tolist())])
            places = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("near", pa.list_(pa.int64()))]))
            return dict(zip(("row", "doc_id", "text_hash"), batch.columns)) | {
                "n_words": pa.array(np.concatenate([np.empty(0, np.int64), *sizes]).astype(np.int64)),
                "places": pa.array(rows, places),
            }

        return find

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = "row long, doc_id long, text_hash long, n_words long, places array<struct<shingle:long,at:long,near:array<long>>>"
    rows = stored(map_batches(numbered, schema, make_places), "decontamination")

    places = rows.select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.shingle", "p.at", "p.near")
    start, size = F.col("at") - F.col("offset"), F.size("words")
    fits = (start >= 0) & (start + size <= F.col("n_words")) & (F.slice("near", window - F.col("offset"), size) == F.col("words"))
    hits = places.join(prefixes, "shingle").where(fits).select("row", "item_id", F.sequence(start, start + size - 1).alias("hit"))
    found = hits.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    return rows.drop("places").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_hash"
    )
