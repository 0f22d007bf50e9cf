"""Turns raw documents into clean, tokenized training documents, stage by stage.

Each stage takes (spark, docs, base), with ``base`` the folder of the other tables, and
returns the documents that it keeps with all their columns; the last returns their tokens.
An empty table stays empty. Repeated rows are treated alike; only the stage for near copies
makes one of them. Null texts and texts without letters go in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm.decontamination import find_contamination
from formledger.llm.jaccard_join import shingle_components
from formledger.llm.language_id import UNDETERMINED, identify_language, learn_profiles
from formledger.llm.piece_encoding import encode_pieces
from formledger.llm.queries import tokenizer_file
from formledger.llm.tables import read_table, stored
from formledger.llm.toxicity import learn_toxicity, toxicity_score

#: A text less like every language's profile than this is in none of them.
LEAST_LIKE = 0.2
#: Probability from which a text counts as toxic.
TOXIC = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without letters and those unlike every language that the documents name."""
    found = identify_language(F.col("text"), learn_profiles(docs))
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= LEAST_LIKE))


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop toxic texts, as the table ``labels`` marks them. Null texts are scored as empty ones."""
    model = learn_toxicity(docs, read_table(spark, base, "labels", "doc_id", "toxic"), docs)
    return docs.where(toxicity_score(F.col("text"), model) < TOXIC)


def _without(docs: DataFrame, rows: DataFrame, how: str = "left_anti") -> DataFrame:
    """``docs`` without the documents in ``rows`` (doc_id, text_hash), or only those with "left_semi"."""
    same = docs["doc_id"].eqNullSafe(rows["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(rows["text_hash"])
    return docs.join(rows, same, how)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document, with the smallest id, of each group linked by near copies.

    Rows that repeat both id and text count as one document, as do exact copies.
    Near copies have at least four fifths of their five-word shingles in common. Documents
    without words are all kept: they have nothing to share."""
    found = stored(shingle_components(docs, width=5, percent=80).where("n_shingles > 0"), "near_copies")
    own = F.struct("doc_id", "text_hash")
    first = found.groupBy("group_id").agg(F.min(own).alias("kept"))
    kept = _without(docs, found.join(first, "group_id").where(~own.eqNullSafe(F.col("kept"))).select("doc_id", "text_hash").distinct())
    repeated = stored(found.groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash"), "near_copies")
    if repeated.isEmpty():
        return kept
    return _without(kept, repeated).unionByName(_without(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all of a shorter one.

    Null and empty texts hold nothing and stay."""
    found = find_contamination(docs, read_table(spark, base, "benchmark", "item_id", "text"))
    return _without(docs, found.where("n_hit > 0").select("doc_id", "text_hash").distinct())


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """(doc_id, ids): the SentencePiece ids of each document."""
    return docs.select("doc_id", encode_pieces(spark, F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_contaminated),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages in order over the table ``documents``, each written and read again by the next."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
