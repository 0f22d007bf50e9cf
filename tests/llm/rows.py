"""Small document tables for the tests; all of their text is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the river carries small boats past old mills while children count herons from a wooden bridge near town".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly"]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, signs only, other scripts, a line of one word, and a very long text."""
    rng = random.Random(3)
    return [None, "", " \t\n ", "word", "?!... --", "Ünïcode “quotes” İ ΣΑΣ straße 北京 e\u0301", "tab\there\x0bvertical\x0cfeed\x00nul", "x" * 5000, sentence(rng, 60_000)]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """(doc_id, text) and columns that carry names which the operators use themselves."""
    schema = "doc_id long, text string, n string, row string, label string, set_id string, word string, items string, score string, start string, component string"
    return spark.createDataFrame([(*r, *["other"] * 9) for r in rows], schema)


def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
