"""Jobs of ``(spark, base)`` that apply each operator to its whole table in the folder ``base``."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm import (
    angular_negatives,
    decontamination,
    hamming_index,
    jaccard_join,
    language_id,
    page_archive,
    piece_encoding,
    quality,
    token_counts,
    token_store,
    toxicity,
    url_filter,
    vectors,
    whitening,
)
from formledger.llm.tables import read_table, remainder, stored
from formledger.session import work_dir


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that ``TOKENIZER_DIR`` names, read here and sent to the tasks."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's quality, learned from the labels of four fifths of the documents."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = quality.learn_quality(docs.where(~held_out), read_table(spark, base, "labels", "doc_id", "quality"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of four fifths of the documents."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = toxicity.learn_toxicity(docs.where(~held_out), read_table(spark, base, "labels", "doc_id", "toxic"), docs)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = read_table(spark, base, "documents", "doc_id", "text", "lang")
    held_out = remainder(F.col("doc_id"), 4) == 2
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify_language(F.col("text"), profiles).alias("found")
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found).select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SentencePiece ids and the text that they decode to."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = docs.select("doc_id", piece_encoding.encode_pieces(spark, F.col("text"), model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", piece_encoding.decode_pieces(spark, F.col("ids"), model).alias("text"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds 2,048 tokens."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    counts = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json").decode())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids to a store, read it back, and describe what it holds."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    path = work_dir(spark, "tokens")
    token_store.write_tokens(docs, tokenizer_file("word_bpe_49k.json").decode(), f"{path}/store", end_id=2)

    def make():
        def describe(docs: dict) -> dict:
            ids, ends = docs["ids"], docs["ids"].offsets.to_numpy()
            held = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(held[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            return {"doc_id": docs["doc_id"], "start": docs["start"], "n_tokens": np.diff(ends).astype(np.int64), "ids_crc32": pa.array(sums, pa.int64())}

        return describe

    return token_store.map_documents(spark, f"{path}/store", "doc_id long, start long, n_tokens long, ids_crc32 long", make)


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Each document's component of near copies: three-word shingles, nine tenths in common."""
    return jaccard_join.shingle_components(read_table(spark, base, "documents", "doc_id", "text"), width=3, percent=90)


#: Hosts and paths to keep or drop before the list of hosts is asked.
RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep each web page, by its url."""
    return url_filter.judge_urls(read_table(spark, base, "pages", "page_id", "url"), RULES, url_filter.unwanted_host(F.col("host")))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return hamming_index.nearest(read_table(spark, base, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands in the benchmark: runs of ten words in common."""
    docs, items = (read_table(spark, base, t, c, "text") for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = decontamination.find_contamination(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every web page to WARC archives, read them back, and describe each record.

    Sizes and digests of responses are taken from the payloads that were read."""
    path = work_dir(spark, "warc")
    page_archive.archive_pages(read_table(spark, base, "pages", "page_id", "url", "html"), path)
    return page_archive.read_pages(spark, path).select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(page_archive.payload_digest(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, in steps of 1/256, with every seventh label off by one.

    The wrong labels make some rows look like others' negatives, as labels of real data do."""
    rows = read_table(spark, base, "embeddings", "vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    return angular_negatives.mine_negatives(rows.where(finite).select("vec_id", label.alias("label"), steps.alias("x")), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's first 32 whitened components, in steps of 1/64 about a large offset."""
    usable = vectors.usable_vectors(read_table(spark, base, "embeddings", "vec_id", "embedding"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = stored(usable.select("vec_id", steps.alias("x")), "whitening")
    learned = whitening.learn_whitening(rows, components=32)
    if learned is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(s)) for s in learned.shares])
    return whitening.whiten(rows, learned).select(
        "vec_id",
        "component",
        F.lit(learned.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(whitening.identity_error(rows, learned)).alias("identity_error"),
    )
