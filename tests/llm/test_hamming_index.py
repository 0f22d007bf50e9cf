"""Nearest vectors against the inner products of all pairs."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from formledger.llm.hamming_index import nearest, search_block

SCHEMA = "vec_id long, embedding array<float>, rank string, score string, x string, y string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, *["other"] * 4) for i, v in rows], SCHEMA)


def test_recall_and_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 48))
    vectors = (centres[rng.integers(0, 30, 3000)] + 0.6 * rng.normal(size=(3000, 48))) * rng.uniform(0.5, 2, (3000, 1))
    vectors = vectors.astype(np.float32)
    vectors[100:130] = vectors[100]  # ties
    odd = [(9001, None), (9002, [0.0] * 48), (9003, [float("nan")] * 48), (9004, [None] * 48), (9005, [1.0, float("inf")] * 24), (9006, [1.0]), (None, [1.0] * 48), (9007, [])]
    df = table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + odd)
    found = nearest(df, F.col("vec_id") % 20 == 0).toPandas()
    exact = vectors.astype(float)
    kept = total = 0
    for query_id, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        score = exact @ exact[query_id]
        assert rows["rank"].tolist() == list(range(1, 21)) and query_id not in set(rows["vec_id"])
        np.testing.assert_allclose(rows["score"], score[rows["vec_id"]], rtol=1e-12)
        assert rows[["score", "vec_id"]].apply(lambda r: (-r["score"], r["vec_id"]), axis=1).is_monotonic_increasing
        score[query_id] = -np.inf
        best = set(np.lexsort((np.arange(len(score)), -score))[:20])
        kept, total = kept + len(best & set(rows["vec_id"])), total + 20
    assert total == 150 * 20 and kept / total >= 0.9


def test_recall_with_a_strong_common_direction(spark):
    rng = np.random.default_rng(6)
    own = rng.normal(size=(30, 48))[rng.integers(0, 30, 3000)] + 1.5 * rng.normal(size=(3000, 48))
    own[:, 0] = 0
    vectors = np.sqrt(1 - 0.95**2) * own / np.linalg.norm(own, axis=1, keepdims=True)
    vectors[:, 0] = 0.95
    vectors = vectors.astype(np.float32)
    found = nearest(table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]), F.col("vec_id") % 20 == 0).toPandas()
    score = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(score, -np.inf)
    kept = sum(len(set(np.argsort(-score[i])[:20]) & set(rows["vec_id"])) for i, rows in found.groupby("query_id"))
    assert kept / (150 * 20) >= 0.9


def test_few_and_no_vectors(spark):
    few = table(spark, [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [-1.0, 0.5]), (3, None)])
    assert [tuple(r) for r in nearest(few, F.col("vec_id") % 20 == 0).orderBy("rank").collect()] == [(0, 1, 1, 4.0), (0, 2, 2, 0.0)]
    assert nearest(few.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest(few, F.col("vec_id") > 50).count() == 0


def test_only_the_best_rows_are_copied_for_their_exact_scores():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 1000))
    vectors[300:400] = vectors[300]  # more ties than places
    vectors[900:960] = -vectors[300]
    ids, codes = rng.permutation(2000), rng.integers(0, 256, (2000, 16), dtype=np.uint8)
    asked = np.array([5, 300, 900, 1999])
    coder = SimpleNamespace(longest=np.linalg.norm(vectors, axis=1).max(), rows=lambda v: codes, queries=lambda v: codes[asked])
    for radius, k in ((128, 20), (128, 3000), (60, 20), (0, 20)):
        tracemalloc.start()
        found = search_block(ids, vectors, ids[asked], vectors[asked], coder, radius, k)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert k > 20 or most < vectors.nbytes / 2
        for at in asked:
            apart = np.bitwise_count(codes ^ codes[at]).sum(axis=1, dtype=int)
            others = np.delete(np.arange(2000), at)
            within = others[apart[others] <= radius]
            if len(within) < k:
                within = others[apart[others] <= np.sort(apart[others])[min(k, 1999) - 1]]
            score = (vectors[within] * vectors[at]).sum(axis=1)
            best = np.lexsort((ids[within], -score))[:k]
            own = found[0] == ids[at]
            assert found[1][own].tolist() == ids[within][best].tolist() and found[2][own].tolist() == score[best].tolist()
