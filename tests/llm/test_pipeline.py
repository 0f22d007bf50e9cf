"""The corpus pipeline on small made-up documents, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from formledger.llm.tables import stored
from tests.llm.rows import documents, odd_texts


def test_stages_keep_the_columns_and_drop_what_they_should(spark, tmp_path):
    clean = [(i, f"Boat {i} passes the old mill number {i * 7} and child {i * 13} counts {i * 3} grey herons there.") for i in range(60)]
    item = "every heron on this river has been counted twice by the two keepers of the mill"
    rows = [*clean, (100, clean[3][1]), (101, None), (102, "12 34 !!"), (103, f"Look: {item}."), (104, "")]
    docs = documents(spark, rows).selectExpr("doc_id", "text", "'en' lang", "'web' source", "cast(length(text) as long) n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, str(tmp_path)), name)
        assert kept.columns == docs.columns
        docs = kept
    assert {r["doc_id"] for r in docs.collect()} == {i for i, _ in clean}
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 60 and result.where("size(ids) = 0").count() == 0


def test_repeated_rows_odd_texts_and_clashing_columns(spark, tmp_path):
    clean = [(i, f"Boat {i} passes the old mill number {i * 7} and child {i * 13} counts {i * 3} grey herons there.") for i in range(40)]
    odd = [(100 + i, t) for i, t in enumerate(odd_texts())]
    docs = documents(spark, [*clean, *clean[:3], clean[0], (5, "The second text of this document tells of bridges, towns and wooden boats."), *odd])
    docs = docs.select("*", *(F.lit("other").alias(c) for c in ("lang", "text_hash", "group_id", "kept", "count", "found", "n_hit")))
    spark.createDataFrame([(1, "ten words that no document of this table has in it")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns
    kept = sorted((r["doc_id"], r["text"]) for r in docs.collect())
    assert [r for r in kept if r in set(clean)] == clean  # each once
    assert sum(i == 5 for i, _ in kept) == 2  # another text with the same id is another document
    assert odd[-1] in kept and not {100, 101, 102, 104} & {i for i, _ in kept}


def test_no_documents(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id long, text string", "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
