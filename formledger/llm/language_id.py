"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent runs of one to three letters, most frequent first. A text
is given the language whose profile orders them most like the text does: the distance sums,
over the text's own most frequent n-grams, how far out of place each stands in the profile.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formledger.llm.tables import map_batches, release_memory

#: N-grams in a profile, of a language and of a text.
PROFILE_SIZE = 300
#: About so many texts of each language are read to learn its profile.
LEARNED_TEXTS = 1_000
#: What a text without letters, or without any learned language, is given.
UNDETERMINED = "und"

_SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Each run of one to three letters as a number, and how often it occurs in the whole text.

    Letters are lower-cased; whatever stands between words counts as one space, which a run
    may begin or end with."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    chars = np.where(_letters()[chars], chars, _SPACE).astype(np.int64)
    chars = chars[np.concatenate(([True], (chars[1:] != _SPACE) | (chars[:-1] != _SPACE)))]
    pairs = chars[:-1] << 21 | chars[1:]
    threes = (pairs[:-1] << 21 | chars[2:])[chars[1:-1] != _SPACE]
    return np.unique(np.concatenate((chars[chars != _SPACE], pairs, threes)), return_counts=True)


def _top(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return codes[np.lexsort((codes, -counts))[:PROFILE_SIZE]]


@dataclass
class Profiles:
    """Ranks of n-grams by language: ``ranks[i, j]`` is that of ``codes[j]`` in ``languages[i]``."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """The closest language, and how close it is from 0 to 1. Ties go to the first by name."""
        codes, counts = letter_ngrams(text or "")
        codes, counts = codes[codes != (_SPACE << 21 | _SPACE)], counts[codes != (_SPACE << 21 | _SPACE)]
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        top = _top(codes, counts)
        at = np.minimum(np.searchsorted(self.codes, top), len(self.codes) - 1)
        ranks = np.where(self.codes[at] == top, self.ranks[:, at], 2 * PROFILE_SIZE)
        # An n-gram that a profile lacks counts as the whole length out of place.
        apart = np.minimum(np.abs(ranks - np.arange(len(top))), PROFILE_SIZE).sum(axis=1)
        best = int(np.argmin(apart))
        return self.languages[best], 1 - float(apart[best]) / (PROFILE_SIZE * len(top))


def learn_profiles(docs: DataFrame, texts: int = LEARNED_TEXTS) -> Profiles:
    """Learn from ``docs`` (text, lang). Rows without text or language are left out.

    Of each language, about ``texts`` different texts are read, chosen by their hash, so that
    neither a very common language nor a text with many copies costs more than others. A
    language with no more than ``texts`` different ones is learned from all of them."""
    known = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    different = known.select("lang", F.xxhash64("text").alias("text_hash")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.empty(0, np.int64), np.empty((0, 0), np.int64))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, texts / n)))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def make():
        def counted(batch: pa.RecordBatch) -> dict | None:
            tables = [pd.DataFrame(dict(zip(("code", "n"), letter_ngrams(text)))).assign(lang=lang) for text, lang in zip(*(c.to_pylist() for c in batch.columns))]
            if not tables:
                return None
            sums = pd.concat(tables).groupby(["lang", "code"], as_index=False)["n"].sum()
            return {"lang": pa.array(sums["lang"], pa.string()), "code": pa.array(sums["code"], pa.int64()), "n": pa.array(sums["n"], pa.int64())}

        return counted

    counts = map_batches(chosen, "lang string, code long, n long", make).groupBy("lang", "code").agg(F.sum("n").alias("n"))
    counts = counts.where(F.col("code") != (_SPACE << 21 | _SPACE))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.select("lang", "code", (F.row_number().over(order) - 1).alias("rank")).where(F.col("rank") < PROFILE_SIZE).toPandas()
    languages, codes = sorted(top["lang"].unique()), np.sort(top["code"].unique())
    ranks = np.full((len(languages), len(codes)), 2 * PROFILE_SIZE)
    ranks[np.searchsorted(languages, top["lang"]), np.searchsorted(codes, top["code"])] = top["rank"]
    return Profiles(languages, codes, ranks)


def identify_language(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text of any length.

    Null texts and texts without letters are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([profiles.identify(t) for t in texts], columns=["lang_pred", "score"])
        release_memory()

    return identified(text)
