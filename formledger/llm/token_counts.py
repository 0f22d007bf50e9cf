"""Token counts of documents, by looking up each word's length in tokens.

Two tiers answer a lookup. A table of the corpus's most frequent words, at most
``FREQUENT_WORDS`` of them, is broadcast to every task. Other words are encoded and
remembered in the Python worker that meets them. The frequent words are counted over all
texts. The table only decides which tier answers, never a count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formledger.llm.tables import map_batches, stored
from formledger.llm.word_codes import CACHED_LENGTH, WordCodes, worker_codes

#: Words in the broadcast table (about 2 MB).
FREQUENT_WORDS = 20_000
#: A task hands on its counts when it holds so many different words.
_COUNTED_WORDS = 400_000


def frequent_words(docs: DataFrame, kept: int = FREQUENT_WORDS) -> list[str]:
    """The ``kept`` most frequent lower-cased words of all texts, most frequent first, then by name.

    Words too long to be remembered are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            found = [(w, n) for w, n in counts.items() if len(w) <= CACHED_LENGTH]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], names=["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if t]
            for start in range(0, len(texts), 500):
                counts.update(chain.from_iterable(t.lower().split() for t in texts[start : start + 500]))
                if len(counts) > _COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    words = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words.withColumn("digits", F.length(F.bin("n"))), "token_counts")
    # Only words with as many binary digits in their count as the last one kept can be among them.
    least, found = 0, 0
    for r in words.groupBy("digits").count().orderBy(F.desc("digits")).collect():
        if found < kept:
            least, found = r["digits"], found + r["count"]
    top = words.where(F.col("digits") >= least).orderBy(F.desc("n"), "word").limit(kept)
    return [r["word"] for r in top.collect()]


class _Lengths(dict):
    """Tokens of each frequent word; other words are asked of the worker's cache."""

    def __init__(self, table: dict[str, int], codes: WordCodes):
        super().__init__(table)
        self._codes = codes

    def __missing__(self, word: str) -> int:
        return len(self._codes[word]) // self._codes.dtype.itemsize


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs`` (doc_id, text).

    ``model`` is the content of a tokenizers JSON file. Counts are those of the library for
    the whole text, without added special tokens. Null and empty texts have 0 bytes and 0
    tokens; repeated rows are each counted; other columns are ignored."""
    spark = docs.sparkSession
    codes = WordCodes(model)
    table = {w: len(codes.encode(w)) // codes.dtype.itemsize for w in frequent_words(docs)}
    shared = spark.sparkContext.broadcast((model, table))

    def make():
        codes = worker_codes(shared.value[0])
        lengths = _Lengths(shared.value[1], codes)

        def tokens(text: str | None) -> int:
            words = codes.words(text or "")
            if words is None:
                return len(codes.encode(text)) // codes.dtype.itemsize
            return sum(map(lengths.__getitem__, words))

        return lambda batch: {
            "doc_id": batch.column(0),
            "n_bytes": batch.column(1),
            "n_tokens": pa.array(map(tokens, batch.column(2).to_pylist()), pa.int64()),
        }

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return map_batches(sized, "doc_id long, n_bytes long, n_tokens long", make)
