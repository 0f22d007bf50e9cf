"""Scores of the classifiers against plain loops over every path, n-gram and passage."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from formledger.llm.attention import fit_bags
from formledger.llm.deobfuscation import STANDS_FOR, SYMBOLS, likeliest
from formledger.llm.language_id import PROFILE_SIZE, learn_profiles
from formledger.llm.token_counts import frequent_words
from tests.llm.rows import documents


def test_likeliest_reading_is_the_cheapest_of_all():
    costs = np.random.default_rng(4).uniform(0.1, 6, (SYMBOLS,) * 3).tolist()

    def cost(written, reading):
        total, before = sum(1.0 for a, b in zip(written, reading) if a != b), (0, 0)
        for symbol in [*(ord(c) - 96 for c in reading), 0]:
            total += costs[before[0]][before[1]][symbol]
            before = before[1], symbol
        return total

    rng = random.Random(2)
    signs = [*STANDS_FOR]
    for _ in range(200):
        written = "".join(rng.choice(pair) for pair in zip(rng.sample("abcdefghij", 7), rng.choices(signs, k=7)))
        readings = map("".join, product(*(STANDS_FOR.get(c, c) for c in written)))
        assert likeliest(written, costs) == min(readings, key=lambda r: cost(written, r)), written


def test_language_distance_is_the_sum_over_ngrams(spark):
    """The texts are made up; the longest n-gram list of a text is shorter than a profile."""
    rows = [("the house and the garden of the town", "en"), ("das haus und der garten der stadt", "de")]
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"))

    def ordered(text):
        padded = f" {text} "
        runs = [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]
        counts = Counter(r for r in runs if r != " " and not (len(r) == 3 and r[1] == " "))

        def code(run):
            return sum(ord(c) << 21 * k for k, c in enumerate(reversed(run)))

        return sorted(counts, key=lambda r: (-counts[r], code(r)))

    known = {lang: {run: rank for rank, run in enumerate(ordered(text))} for text, lang in rows}
    for text in ("the town and the house", "garten und haus", "a stadt of the garden", "zzz"):
        runs = ordered(text)
        apart = {lang: sum(min(abs(ranks.get(r, 2 * PROFILE_SIZE) - i), PROFILE_SIZE) for i, r in enumerate(runs)) for lang, ranks in known.items()}
        best = min(sorted(apart), key=apart.get)
        assert profiles.identify(text) == (best, pytest.approx(1 - apart[best] / PROFILE_SIZE / len(runs)))


def test_attention_scores_are_those_of_a_plain_loop():
    rng = np.random.default_rng(8)
    sizes = rng.integers(1, 6, 40)
    items = rng.normal(size=(int(sizes.sum()), 3))
    model = fit_bags(items, sizes, (rng.random(40) < 0.5).astype(float), steps=30)
    encode, shift, attend, gate, item, classify, offset = model.weights
    ends = np.cumsum([0, *sizes])
    for (a, b), score in zip(pairwise(ends), model.score(items, sizes), strict=True):
        hidden = [np.tanh((x - model.mean) / model.scale @ encode + shift) for x in items[a:b]]
        raw = [math.exp(sum(np.tanh(h @ attend) / (1 + np.exp(-(h @ gate))) * item)) for h in hidden]
        pooled = sum(r / sum(raw) * h for r, h in zip(raw, hidden))
        assert score == pytest.approx(1 / (1 + math.exp(-(pooled @ classify + offset[0]))))


def test_frequent_words_come_from_so_many_documents(spark):
    docs = documents(spark, [(i, f"Common common word{i}") for i in range(50)] + [(None, None), (51, "")])
    assert frequent_words(docs)[0] == "common" and len(frequent_words(docs)) == 51
    assert len(frequent_words(docs.where(F.col("doc_id") < 50))) == 51
    assert frequent_words(docs, kept=1) == ["common"]


def test_frequent_words_are_counted_over_all_texts(spark):
    """A word is in the table by its count over the whole corpus, however few texts hold it."""
    docs = documents(spark, [(i, f"word{i}") for i in range(3000)] + [(3000, "rare " * 9), (3001, "seldom " * 8)])
    assert frequent_words(docs, kept=3) == ["rare", "seldom", "word0"]
