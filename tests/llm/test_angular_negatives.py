"""Hard negatives against the inner products of all pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formledger.llm import angular_negatives as an
from formledger.llm.vectors import arrays

SCHEMA = "vec_id long, label int, x array<long>, norm string, score string, rank string, positives string"


def table(spark, rows):
    return spark.createDataFrame([(*r, *["other"] * 4) for r in rows], SCHEMA)


def by_hand(rows, every, positives, negatives, low, high):
    found = []
    for a, label, x in rows:
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(-s, i) for s, i, other in scored if other != label and low * -score <= 100 * -s <= high * -score]
            found += [(a, positive, rank, i, -score, s) for rank, (s, i) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(1 << 14, 1 << 11), (70, 9)], ids=["one block", "many blocks"])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(an, "ROWS", blocks[0])
    monkeypatch.setattr(an, "ANCHORS", blocks[1])
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(6, 10))[rng.integers(0, 6, 400)] * 40 + rng.normal(size=(400, 10)) * 25).astype(int)
    x[50:170] = x[50]  # a vector that many rows share, and so many ties
    x[200:203] = 0
    rows = [(i, int(rng.integers(0, 4)) if i < 380 else 9, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, 1, None), (1010, None, [1] * 10), (None, 1, [1] * 10), (1020, 1, [None] * 10), (1030, 1, [1, 2]), (1040, 1, [1 << 40] * 10), (1050, 1, []), rows[30]]
    found = an.mine_negatives(table(spark, rows + odd), F.col("vec_id") % 10 == 0)
    expected = by_hand(rows, 10, 5, 3, 50, 95)
    assert len(expected) > 200 and sorted(map(tuple, found.collect())) == expected
    found = an.mine_negatives(table(spark, rows), F.col("vec_id") % 40 == 0, positives=2, negatives=7, low=-30, high=100)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 40, 2, 7, -30, 100)


def test_large_numbers_are_scored_exactly(spark):
    big = an.LARGEST - 1
    rows = [(0, 1, [big, big, 1]), (1, 1, [big, big, 3]), (2, 1, [big, big, 2]), (3, 2, [big // 2 + 3, big // 2, 5]), (4, 2, [big // 2 + 3, big // 2, 4])]
    assert sorted(map(tuple, an.mine_negatives(table(spark, rows), F.col("vec_id") == 0).collect())) == [
        r for r in by_hand(rows, 5, 5, 3, 50, 95)
    ]


def test_bounds_hold_every_score():
    rng = np.random.default_rng(7)
    x = np.vstack((rng.normal(size=(300, 5)), np.eye(5), -np.eye(5), np.zeros((1, 5)))) * 100
    norms, angles = an.find_angles(x, an.choose_directions(x))
    block = an.Block.__new__(an.Block)
    block.norms, block.angles = norms, angles
    for v, norm, own in zip(x, norms, angles):
        low, high = block.bounds(slice(None), norm, own)
        assert ((low <= x @ v) & (x @ v <= high)).all()


def test_many_rows_are_scored_without_a_copy_of_them():
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, (2000, 500))
    x[:, 0] += 300  # all rows lie within reach of each other
    x[40:90] = x[40]
    labels = np.where(np.arange(2000) % 10 == 0, 1, 2)
    norms, angles = an.find_angles(x.astype(float), an.choose_directions(x.astype(float), 4))
    block = an.Block(pa.table({"vec_id": np.arange(2000), "label": labels, "norm": norms, "x": arrays(x), "angles": arrays(angles)}))
    for anchor in (0, 40, 41):
        asked = {"vec_id": anchor, "label": labels[anchor], "norm": norms[anchor], "x": x[anchor], "angles": angles[anchor]}
        scores = x @ x[anchor]
        top = int(np.sort(scores)[-2])
        tracemalloc.start()
        [(positive, score, found, found_scores)] = an.nearest_unlike(block, asked | {"positives": [{"vec_id": 7, "score": top}]}, 1, 99, 5)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        inside = np.flatnonzero((labels != labels[anchor]) & (100 * scores >= top) & (100 * scores <= 99 * top))
        best = inside[np.lexsort((inside, -scores[inside]))[:5]]
        assert (positive, score, found.tolist(), found_scores.tolist()) == (7, top, best.tolist(), scores[best].tolist())
        assert labels[anchor] == 2 or most < block.exact.nbytes / 4


def test_too_few_rows(spark):
    none = table(spark, [])
    assert an.mine_negatives(none, F.col("vec_id") == 0).count() == 0
    alone = table(spark, [(0, 1, [1, 2]), (1, 2, [2, 1])])
    assert an.mine_negatives(alone, F.col("vec_id") == 0).count() == 0
    assert an.mine_negatives(alone, F.col("vec_id") == 7).count() == 0
