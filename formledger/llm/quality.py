"""Text quality, learned from document labels by attention over passages.

A document is a bag of passages of 64 words. Each passage is described by what its
characters are and how much its words repeat; see ``attention`` for the classifier.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formledger.llm.attention import BagClassifier, fit_bags
from formledger.llm.tables import labelled_texts, map_batches
from formledger.llm.words import SPACED, blocks, hash_words

PASSAGE_WORDS = 64
#: Labelled documents that the classifier is fitted on.
LEARNED_DOCUMENTS = 6_000


def _character_kinds() -> np.ndarray:
    """Capital, small letter, digit, white space, sentence mark, loud mark, other sign, beyond ASCII."""
    kinds = np.full(256, 6)
    kinds[0x80:] = 7
    for kind, chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t\n\v\f\r", ".,;:'\"()-", "!?")):
        kinds[[ord(c) for c in chars]] = kind
    return kinds


_KINDS = _character_kinds()
FEATURES = 11


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``FEATURES`` numbers for each passage, and how many passages each text has.

    A text without words has one passage of zeros."""
    words = hash_words(texts, SPACED)
    n_words = np.diff(words.bounds)
    sizes = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    full = n_words > 0
    firsts = np.concatenate([np.empty(0, np.int64), *(np.arange(a, b, PASSAGE_WORDS) for a, b in zip(words.bounds[:-1], words.bounds[1:]))]).astype(np.int64)
    features = np.zeros((int(sizes.sum()), FEATURES))
    if not len(firsts):
        return features, sizes
    ends = np.append(firsts[1:], len(words.hashes))
    passage = np.repeat(np.arange(len(firsts)), ends - firsts)
    places = np.append(words.starts, len(words.data))
    lengths = places[ends] - places[firsts]
    kinds = _KINDS[words.data[places[firsts[0]] :]] + 8 * np.repeat(np.arange(len(firsts)), lengths)
    by_kind = np.bincount(kinds, minlength=8 * len(firsts)).reshape(-1, 8) / lengths[:, None]
    repeated = np.zeros(len(words.hashes))
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])
    different = np.unique(passage.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24)) >> np.uint64(40)
    n = ends - firsts
    found = np.column_stack((by_kind, np.bincount(passage, repeated) / n, np.bincount(different.astype(np.int64), minlength=len(n)) / n, lengths / n / 10))
    features[np.repeat(full, sizes)] = found
    return features, sizes


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = LEARNED_DOCUMENTS) -> BagClassifier:
    """Fit on up to ``documents`` of the labelled ``docs`` (doc_id, text); ``labels`` has doc_id, quality."""

    def make():
        def described(batch: pa.RecordBatch) -> dict:
            rows = []
            for _, texts in blocks(batch.column(0).to_pylist()):
                features, sizes = passage_features(texts)
                rows += [f.astype(np.float32).tobytes() for f in np.split(features, np.cumsum(sizes)[:-1])]
            return {"passages": pa.array(rows, pa.binary()), "label": batch.column(1)}

        return described

    rows = map_batches(labelled_texts(docs, labels, "quality", documents), "passages binary, label int", make).collect()
    rows.sort(key=lambda r: (bytes(r["passages"]), r["label"]))  # the same fit in every run
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES).astype(float) for r in rows]
    return fit_bags(np.concatenate([np.empty((0, FEATURES)), *bags]), np.array([len(b) for b in bags], dtype=np.int64), np.array([r["label"] for r in rows], dtype=float))


def quality_score(text: Column, model: BagClassifier) -> Column:
    """The probability from 0 to 1 that a text, read whole, is good. Null counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        parts = []
        for _, some in blocks(texts.tolist()):
            features, sizes = passage_features(some)
            parts.append(model.score(features, sizes))
        return pd.Series(np.concatenate([np.empty(0), *parts]))

    return scored(text)
