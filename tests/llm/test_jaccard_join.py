"""Components of near copies against a comparison of all pairs."""

import random
import re

import pytest

from formledger.llm import jaccard_join
from formledger.llm.jaccard_join import shingle_components
from tests.llm.rows import documents, no_documents, odd_texts, sentence


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets = [shingle_set(t, width) for _, t in rows]
    top = list(range(len(rows)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                top[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), smallest[find(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["heron", "lantern", "quay"])
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_same_components_as_comparing_all_pairs(spark, width, percent):
    rng = random.Random(width)
    texts = odd_texts()
    for size in (2, 3, 4, 12, 30, 31, 80, 200, 700):
        first = sentence(rng, size)
        texts += [first, first.upper(), f"  {first}\n"]
        texts += [edited(rng, first, e) for e in (1, 1, 2, 3, 5, 8, 12) if e < size]
        chained = first  # each link of the chain is close to the one before, its ends are far apart
        for _ in range(6):
            chained = edited(rng, chained, max(1, size // 90))
            texts.append(chained)
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = list(zip(order, texts))
    found = shingle_components(documents(spark, rows), width, percent).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == expected(rows, width, percent)


def test_a_large_group_of_near_copies_stays_one_component(spark):
    rng = random.Random(5)
    first = sentence(rng, 300)
    rows = [(i + 10, edited(rng, first, 2)) for i in range(300)] + [(i + 1000, first) for i in range(300)] + [(5, sentence(rng, 300))]
    found = dict(shingle_components(documents(spark, rows), 3, 90).select("doc_id", "component_id").collect())
    assert found == {i: 5 if i == 5 else 10 for i, _ in rows}


def test_texts_just_outside_a_large_group_are_not_paired_with_all_of_it(spark, monkeypatch):
    checked, verified = [], jaccard_join._verified

    def counted(pairs, *others):
        checked.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(jaccard_join, "_verified", counted)
    monkeypatch.setattr(jaccard_join, "_ELEMENTS", 20_000)  # so that the group is compared in several parts
    rng = random.Random(11)
    first = sentence(rng, 300)
    texts = [f"{first} end{i}" for i in range(250)]
    texts += [edited(rng, first, 7) for _ in range(40)]  # too far from nearly all others
    for _ in range(10):  # linked to the group by one text between
        between = edited(rng, first, 4)
        texts += [between, edited(rng, between, 4)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = shingle_components(documents(spark, rows), 5, 80).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 80)
    assert sum(checked) < 6 * len(rows)


def test_groups_without_pairs_left_out_are_compared_once(spark, monkeypatch):
    compared, pairs = [], jaccard_join._remaining_pairs

    def counted(shared, *others):
        compared.append(shared.count())
        return pairs(shared, *others)

    monkeypatch.setattr(jaccard_join, "_remaining_pairs", counted)
    rng = random.Random(8)
    rows = [(i, sentence(rng, 80)) for i in range(40)]
    found = shingle_components(documents(spark, rows), 5, 80).select("doc_id", "component_id")
    assert sorted(map(tuple, found.collect())) == [(i, i) for i in range(40)]
    assert compared[0] > 0 and compared[1] == 0


def test_no_documents(spark):
    assert shingle_components(no_documents(spark), 3, 90).count() == 0


def test_repeated_and_null_ids(spark):
    text = "one two three four five six"
    found = shingle_components(documents(spark, [(4, text), (4, text), (None, text), (None, None)]), 3, 90)
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in found.collect()) == [("4", 4, 4), ("4", 4, 4), ("None", 0, None), ("None", 4, 4)]
