"""Benchmark passages in documents against a search of every window at every place."""

import random
import re

from formledger.llm.decontamination import find_contamination
from tests.llm.rows import documents, no_documents, odd_texts, sentence


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, window=10):
    found = []
    for doc_id, text in texts:
        words, hit, seen = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            size = min(window, len(own))
            cut = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
            for i in range(len(words) - size + 1) if size else ():
                if tuple(words[i : i + size]) in cut:
                    hit |= set(range(i, i + size))
                    seen.add(str(item_id))
        found.append((doc_id, len(words), len(hit), sorted(seen)))
    return sorted(found, key=str)


def test_same_hits_as_searching_every_place(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, n)) for i, n in enumerate([10, 11, 25, 60, 9, 3, 2, 1, 14])]
    items += [(20, None), (21, ""), (22, "?!"), (23, items[2][1]), (24, "Ünïcode “quotes”"), (25, "a a a a a a a a a a a a"), (26, "a a")]
    texts = odd_texts()[:-1]
    for _, item in items:
        words = (item or "").split()
        texts.append(f"{sentence(rng, 30)} {item} {sentence(rng, 5)}")
        texts.append(", ".join(words[: len(words) // 2]).upper())
        texts.append(" -- ".join(words[1:]))
        texts.append(" ".join(words[:-1] + ["otherwise"]))
    texts += ["a " * 40, items[0][1] * 2, " ".join([items[1][1]] * 3)]
    rows = [*enumerate(texts), (0, texts[9]), (None, texts[9])]
    found = find_contamination(documents(spark, rows), documents(spark, items).withColumnRenamed("doc_id", "item_id"))
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()), key=str) == expected(rows, items)


def test_long_text_and_empty_tables(spark):
    long = odd_texts()[-1]
    item = " ".join(long.split()[40_000:40_030])
    items = documents(spark, [(1, item)]).withColumnRenamed("doc_id", "item_id")
    found = find_contamination(documents(spark, [(1, long)]), items).first()
    assert (found["n_words"], found["n_hit"] >= 30, found["items"]) == (60_000, True, ["1"])
    assert find_contamination(no_documents(spark), items).count() == 0
    none = find_contamination(documents(spark, [(1, item)]), items.limit(0)).first()
    assert (none["n_words"], none["n_hit"], none["items"]) == (30, 0, [])
