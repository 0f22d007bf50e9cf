"""Language, toxicity and quality of held-out documents, and of odd ones."""

import os
from itertools import product

import pytest
from pyspark.sql import functions as F

from formledger.llm import queries
from formledger.llm.deobfuscation import character_costs, restored
from formledger.llm.language_id import identify_language, learn_profiles
from formledger.llm.quality import learn_quality, quality_score
from formledger.llm.toxicity import learn_toxicity, toxicity_score
from tests.llm.rows import documents, no_documents, odd_texts


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def rates(found, label):
    """Of the held-out rows: the share predicted among those with label 1, and with label 0."""
    held = found.where("held_out").groupBy(label).agg(F.avg("predicted").alias("share")).collect()
    return [r["share"] for r in sorted(held, key=lambda r: -r[label])]


def test_held_out_toxicity(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    caught, wrong = rates(queries.document_toxicity(spark, corpus).join(labels, "doc_id"), "toxic")
    assert caught > 0.9 and wrong < 0.02


def test_held_out_quality(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    kept, wrong = rates(queries.document_quality(spark, corpus).join(labels, "doc_id"), "quality")
    assert kept > 0.97 and wrong < 0.15


def test_held_out_languages(spark, corpus):
    found = queries.document_languages(spark, corpus).where("held_out").join(spark.read.parquet(f"{corpus}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def small(spark):
    """Made-up rows: insults and shouting are toxic and of low quality."""
    good = [(i, f"The boat number {i} passes the old mill and the bridge in the morning.") for i in range(40)]
    bad = [(100 + i, f"YOU nitwit {i} !!! what a NITWIT nitwit !!! $$$ $$$") for i in range(40)]
    odd = [(200 + i, t) for i, t in enumerate(odd_texts())]
    docs = documents(spark, [*good, *bad, *odd, (0, "again"), (None, "no id")])
    labels = spark.createDataFrame([(i, int(i >= 100), int(i < 100)) for i, _ in good + bad] + [(1, None, None), (None, 1, 1), (5000, 1, 1)], "doc_id long, toxic int, quality int")
    return docs, labels


def test_small_and_odd_rows(spark):
    docs, labels = small(spark)
    toxic = learn_toxicity(docs, labels, docs)
    good = learn_quality(docs, labels)
    for score, high in ((toxicity_score(F.col("text"), toxic), range(100, 140)), (quality_score(F.col("text"), good), range(1, 40))):
        found = docs.select("doc_id", score.alias("found")).collect()
        assert len(found) == docs.count() and all(0 <= r["found"] <= 1 for r in found)
        of = {r["doc_id"]: r["found"] for r in found}
        assert all((of[i] >= 0.5) == (i in high) for i in [*range(1, 40), *range(100, 140)])


def test_copies_of_a_long_toxic_text(spark):
    """Made-up rows: a third are copies of one toxic text, whose many ordinary words no other text has."""
    ordinary = " ".join(map("".join, product(("bo", "ka", "mi", "ru", "te", "lo", "sha", "ven", "dor"), repeat=3)))
    copied = f"{ordinary} scoundrel"
    good = [f"The boat number {i} of the {('miller', 'painter')[i % 2]} passes the old bridge." for i in range(60)]
    bad = [f"The boat number {i} of the {('nitwit', 'scoundrel')[i % 2]} passes the old bridge." for i in range(20)]
    docs = documents(spark, list(enumerate([*good, *bad, *[copied] * 40])))
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "doc_id long, toxic int")
    # The last copy is labelled wrongly; most of them decide.
    labels = labels.withColumn("toxic", F.when(F.col("doc_id") == 119, 0).otherwise(F.col("toxic")))
    score = toxicity_score(F.col("text"), learn_toxicity(docs, labels, docs))
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", score.alias("found")).collect()}
    assert [i for i in range(120) if (found[i] >= 0.5) != (i >= 60)] == []


def test_without_labels_or_documents(spark):
    docs, labels = small(spark)
    for table, known in ((docs, labels.limit(0)), (no_documents(spark), labels)):
        toxic = learn_toxicity(table, known, table)
        good = learn_quality(table, known)
        scores = table.select(toxicity_score(F.col("text"), toxic).alias("a"), quality_score(F.col("text"), good).alias("b")).collect()
        assert len(scores) == table.count() and all(0 <= x <= 1 for r in scores for x in r)


def test_disguised_words_are_restored(spark):
    costs = character_costs(spark.createDataFrame([("the nitwit sat with the idiots in the garden",)] * 50, "text string")).tolist()
    for written in ("n1tw1t", "n.i.t.w.i.t", "niiiitwit", "n i t w i t", "ni+wi+"):
        assert restored(written, costs) == "nitwit", written
    assert restored("garden,", costs) == "garden"


def test_languages_of_odd_rows(spark):
    rows = [("the house and the garden of the town", "en"), ("das haus und der garten der stadt", "de"), (None, "de"), ("text", None)] * 3
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    texts = [*odd_texts(), "the town and the house", "der garten und das haus"]
    found = [r[0] for r in documents(spark, list(enumerate(texts))).orderBy("doc_id").select(identify_language(F.col("text"), profiles)).collect()]
    assert [r["lang_pred"] for r in found[-2:]] == ["en", "de"]
    assert [r["lang_pred"] for r in found[:3]] == ["und"] * 3 and found[4]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert documents(spark, [(1, "text")]).select(identify_language(F.col("text"), nothing).alias("f")).first()["f"]["lang_pred"] == "und"


def test_language_with_few_texts_and_many_copies(spark):
    """A language whose rows are nearly all copies is still learned from all of its texts."""
    german = [f"das haus {i} und der garten der stadt" for i in range(20)]
    rows = [("the house and the garden of the town", "en")] + [(t, "de") for t in german]
    copies = spark.range(400_000).select(F.lit(german[0]).alias("text"), F.lit("de").alias("lang"))
    once = learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    found = learn_profiles(spark.createDataFrame(rows, "text string, lang string").unionByName(copies))
    assert found.languages == once.languages == ["de", "en"]
    assert found.codes.tolist() == once.codes.tolist() and found.ranks.tolist() == once.ranks.tolist()
