"""Toxicity of texts: disguised words are restored, then the restored words are scored.

The score is a logistic regression on which telling words, or beginnings of words, a text
has anywhere. Both the telling words and their weights are learned from labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formledger.llm.deobfuscation import apart_letters, character_costs, restored
from formledger.llm.tables import different_labelled_texts, map_batches, release_memory, stored

#: Different labelled texts that the classifier is fitted on.
LEARNED_DOCUMENTS = 10_000
#: Telling words that the classifier keeps, and different toxic texts that must have each.
TELLING, LEAST_SEEN = 600, 4
#: Tokens that a task remembers; when full, the cache starts anew.
_CACHED = 100_000


def word_signs(word: str) -> list[str]:
    """A word itself, and its beginnings of four to six letters (marked by a dash)."""
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n)]


class _Signs(dict):
    """For each token, the numbers of the telling words that its restored text has."""

    def __init__(self, telling: dict[str, int] | None, costs: list):
        super().__init__()
        self._telling, self._costs = telling, costs

    def __missing__(self, token: str) -> tuple:
        signs = [s for word in restored(token, self._costs).split() for s in word_signs(word)]
        if self._telling is not None:
            signs = [self._telling[s] for s in signs if s in self._telling]
        if len(token) <= 64:
            if len(self) >= _CACHED:
                self.clear()
            self[token] = tuple(signs)
        return tuple(signs)

    def of(self, text: str | None) -> set:
        """Those of a whole text."""
        text = (text or "").lower()
        return set().union(*map(self.__getitem__, {*text.split(), *apart_letters(text)}))


@dataclass
class ToxicityModel:
    telling: dict[str, int]
    weights: np.ndarray
    offset: float
    costs: list

    def scorer(self) -> _Signs:
        return _Signs(self.telling, self.costs)

    def score(self, signs: set[int]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.weights[list(signs)].sum(), -30, 30))))


def _fit(rows: list[tuple[list[int], int]], size: int, steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and offset of a slightly regularised logistic regression on sets of signs, with Adam.

    Both labels weigh the same in total, however few texts are toxic, so that one strong sign can
    be enough. Without texts of both labels nothing is learned."""
    label = np.array([r[1] for r in rows], dtype=float)
    if len(set(label)) < 2:
        return np.zeros(size), -30.0 if not label.any() else 30.0
    share = np.where(label == 1, 0.5 / label.sum(), 0.5 / (len(label) - label.sum()))
    # Every row has one more sign, whose weight is the offset.
    row = np.repeat(np.arange(len(rows)), [len(signs) + 1 for signs, _ in rows])
    sign = np.concatenate([[*signs, size] for signs, _ in rows]).astype(np.int64)
    penalty = np.append(np.full(size, 1e-4), 0)
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(np.bincount(row, weights[sign]), -30, 30))) - label) * share
        slope = np.bincount(sign, error[row], size + 1) + penalty * weights
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        weights -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:size], float(weights[size])


def learn_toxicity(docs: DataFrame, labels: DataFrame, corpus: DataFrame, documents: int = LEARNED_DOCUMENTS) -> ToxicityModel:
    """Fit on up to ``documents`` different texts of the labelled ``docs`` (doc_id, text); ``labels`` has doc_id, toxic.

    The character model that restores words is learned from every text of ``corpus`` (text)."""
    costs = character_costs(corpus).tolist()
    known = stored(different_labelled_texts(docs, labels, "toxic", documents), "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = _Signs(None, costs)
        for batch in batches:
            found = pd.DataFrame({"sign": [list(signs.of(t)) for t in batch.column(0).to_pylist()], "toxic": batch.column(1).to_pylist()})
            sums = found.explode("sign").dropna().groupby("sign")["toxic"].agg(["sum", "count"]).reset_index()
            yield pa.RecordBatch.from_arrays([pa.array(sums["sign"], pa.string()), pa.array(sums["sum"], pa.int64()), pa.array(sums["count"], pa.int64())], names=["sign", "toxic", "n"])

    of_label = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    usual = (of_label.get(1, 0) + 1) / (sum(of_label.values()) + 2)
    seen = known.mapInArrow(count, "sign string, toxic long, n long").groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    # How far the toxic share among documents with the sign exceeds the usual share, in standard errors.
    excess = (F.col("toxic") - F.col("n") * usual) / F.sqrt(F.col("n") * (usual * (1 - usual)))
    best = seen.where(F.col("toxic") >= LEAST_SEEN).withColumn("excess", excess).where("excess > 4").orderBy(F.desc("excess"), "sign").limit(TELLING)
    telling = {r["sign"]: i for i, r in enumerate(best.collect())}

    def make():
        signs = _Signs(telling, costs)
        return lambda batch: {"signs": pa.array([sorted(signs.of(t)) for t in batch.column(0).to_pylist()], pa.list_(pa.int64())), "label": batch.column(1)}

    rows = sorted((r["signs"], r["label"]) for r in map_batches(known, "signs array<long>, label int", make).collect())
    weights, offset = _fit(rows, len(telling))
    return ToxicityModel(telling, weights, offset, costs)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability from 0 to 1 that a text, read whole, is toxic. Null counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        signs = model.scorer()
        for texts in batches:
            yield pd.Series([model.score(signs.of(t)) for t in texts], dtype=float)
        del signs
        release_memory()

    return scored(text)
