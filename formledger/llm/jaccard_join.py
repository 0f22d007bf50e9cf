"""Documents whose word shingles overlap enough, joined into connected components.

Documents with equal shingle sets are one class, and one document speaks for each class.
Classes that share a signature (see ``signatures``) are candidates. In each group that
shares one, the classes are first compared with one of them; those that this doesn't join
are compared with each other by sketches, in blocks, and of the pairs that the sketches
can't rule out, only as many as could join the group are compared exactly. Where that leaves
pairs out, the sets themselves are brought together and compared in place, and only links
that join components come out. So no connection between different sets is lost, while a
group of very many near copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formledger.llm.bits import bit_table, may_have
from formledger.llm.components import connected_components
from formledger.llm.signatures import fold, most_apart, set_signatures, set_sketch
from formledger.llm.tables import map_batches, stored
from formledger.llm.words import blocks, mix, shingle_sets

#: Classes of one signature that are compared with each other at a time.
_BLOCK = 2048
#: Elements of sets that are compared exactly with as many others at a time (1 MB).
_ELEMENTS = 1 << 17


def _sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    for _, some in blocks(texts):
        yield from shingle_sets(some, width)


def _set_id(elements: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    total = mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))
    return int(mix(np.array([total]))[0].view(np.int64))


def _of_speakers(docs: DataFrame, speakers: DataFrame) -> DataFrame:
    """(text) of ``docs`` without most rows that speak for no class in ``speakers`` (doc_id)."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(speakers, F.xxhash64("doc_id")))

    @F.arrow_udf("boolean")
    def speaks(keys: pa.Array) -> pa.Array:
        return pa.array(may_have(table.value, keys.to_numpy()))

    return docs.where(speaks(F.xxhash64("doc_id"))).select("text")


def _can_link(a: Column, b: Column, percent: int) -> Column:
    """False where the sketches of two classes (structs of n, sketch) show that they differ too much."""

    @F.arrow_udf("boolean")
    def can(n: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        allowed, found = most_apart(n.to_numpy(), percent), []
        for most, x, y in zip(allowed.tolist(), first.to_pylist(), second.to_pylist()):
            size = min(len(x), len(y))
            differ = fold(np.frombuffer(x, np.uint8), size) ^ fold(np.frombuffer(y, np.uint8), size)
            found.append(int(np.bitwise_count(differ).sum()) <= most)
        return pa.array(found, pa.bool_())

    return can(a["n"] + b["n"], a["sketch"], b["sketch"])


def _elements(needed: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(set_id, elements) of the classes ``needed`` (set_id, doc_id)."""

    def make():
        def elements(batch: pa.RecordBatch) -> dict:
            sets = list(_sets(batch.column(0).to_pylist(), width))
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
            return {"set_id": pa.array(map(_set_id, sets), pa.int64()), "elements": pa.ListArray.from_arrays(offsets, values)}

        return elements

    found = map_batches(_of_speakers(docs, needed), "set_id long, elements array<long>", make)
    return stored(found.join(needed.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "jaccard")


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that are linked, by their exact sets."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes.select("set_id", "doc_id"), "set_id"), "jaccard")
    found = _elements(needed, docs, width)
    of_a, of_b = (found.select(F.col("set_id").alias(c), F.col("elements").alias(f"of_{c}")) for c in ("a", "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(of_a, "a").join(of_b, "b").where(100 * shared >= percent * union).select("a", "b")


def _labelled(nodes: DataFrame, joined: DataFrame, name: str, label: str) -> DataFrame:
    """``nodes`` with the component of the class in column ``name`` as ``label``; a class without links is its own."""
    found = nodes.join(joined.select(F.col("node").alias(name), F.col("component").alias(label)), name, "left")
    return found.withColumn(label, F.coalesce(label, name))


def _one_of_each(rows: np.ndarray, merged: np.ndarray, i: int) -> np.ndarray:
    """One of ``rows`` for each label in ``merged`` other than row ``i``'s; these labels then become row ``i``'s."""
    apart = rows[merged[rows] != merged[i]]
    apart = apart[np.unique(merged[apart], return_index=True)[1]]
    if len(apart):
        merged[np.isin(merged, merged[apart])] = merged[i]
    return apart


def _ordered(ids: np.ndarray, rows: np.ndarray, i: int) -> np.ndarray:
    """The pairs of row ``i`` with each of ``rows``, the smaller id first."""
    return np.stack((np.minimum(ids[rows], ids[i]), np.maximum(ids[rows], ids[i])), axis=1)


def _remaining_pairs(shared: DataFrame, joined: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(a, b, unfinished): pairs that share a signature, aren't in one component yet, and might be linked.

    Only those that would join components if all of them were links: fewer than a group has
    members. Where that leaves pairs out, ``unfinished`` is the group's signature, else null.
    ``shared`` has (signature, first, set_id), ``joined`` has (node, component)."""
    labels = _labelled(shared, joined, "set_id", "component")
    groups = labels.groupBy("signature").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members")
    )
    # Groups of two were compared already, and of groups with the same members one is enough.
    open_groups = groups.where("size > 2 and low <> high").groupBy("members", "size").agg(F.min("signature").alias("signature"))
    parts = F.ceil(F.col("size") / _BLOCK).cast("int")
    rows = labels.join(open_groups, "signature").join(classes.select("set_id", "n", "sketch"), "set_id")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("set_id"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.select("signature", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "set_id", "first", "component", "n", "sketch")

    def compare(table: pa.Table) -> pa.Table:
        x, y, first, signature = (table[c][0].as_py() for c in ("x", "y", "first", "signature"))
        table = table.filter(pc.not_equal(table["set_id"], first))
        own, ids, component, n = (table[c].to_numpy() for c in ("own", "set_id", "component", "n"))
        sketches = [np.frombuffer(s, np.uint8) for s in table["sketch"].to_pylist()]
        size = min(map(len, sketches), default=8)
        bits = np.array([fold(s, size) for s in sketches], np.uint8).reshape(-1, size).view(np.uint64)
        others = np.flatnonzero(own == y)
        other_bits, other_n, other_component = bits[others], n[others], component[others]
        found, merged, unfinished = [], component.copy(), False
        for k, i in enumerate(np.flatnonzero(own == x)):
            start = k + 1 if x == y else 0  # each pair once
            differ = np.bitwise_count(other_bits[start:] ^ bits[i]).sum(axis=1, dtype=np.int64)
            fits = others[start:][(differ <= most_apart(other_n[start:] + n[i], percent)) & (other_component[start:] != component[i])]
            joins = _one_of_each(fits, merged, i)
            unfinished |= len(joins) < len(fits)
            found.append(_ordered(ids, joins, i))
        pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
        left = pa.array([signature if unfinished else None] * len(pairs), pa.int64())
        return pa.table([pairs[:, 0], pairs[:, 1], left], names=["a", "b", "unfinished"])

    return rows.groupBy("signature", "x", "y").applyInArrow(compare, "a long, b long, unfinished long").distinct()


def _joining_links(pairs: DataFrame, joined: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links that join all components that are linked, among those that ``pairs`` (a, b) connect.

    Components that pairs connect make a cluster. In each cluster, the classes outside its
    largest component are compared with all others, by their exact sets. Each comparison of a
    part with a part returns fewer links than it has classes."""
    ends = _labelled(_labelled(pairs, joined, "a", "of_a"), joined, "b", "of_b")
    clusters = connected_components(ends.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    clusters = clusters.select(F.col("component").alias("cluster"), F.col("node").alias("component"))
    members = stored(_labelled(classes.select("set_id", "doc_id", "n"), joined, "set_id", "component").join(clusters, "component"), "jaccard")
    sizes = members.groupBy("cluster", "component").agg(F.sum("n").alias("n"))
    sizes = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"), (F.sum("n") - F.max("n")).alias("outside"))

    rows = members.select("cluster", "component", "set_id").join(sizes, "cluster").join(_elements(members, docs, width), "set_id")
    parts = {c: F.ceil(F.col(c) / _ELEMENTS).cast("int") for c in ("all", "outside")}
    own = {c: F.pmod(F.xxhash64("set_id"), p).cast("int") for c, p in parts.items()}
    every = {c: F.explode(F.sequence(F.lit(0), p - 1)) for c, p in parts.items()}
    about = ["set_id", "component", "largest", "elements"]
    asking = rows.where("component <> largest").select("cluster", own["outside"].alias("x"), every["all"].alias("y"), F.lit(True).alias("asks"), *about)
    asked = rows.select("cluster", every["outside"].alias("x"), own["all"].alias("y"), F.lit(False).alias("asks"), *about)

    def compare(table: pa.Table) -> pa.Table:
        asks, ids, component, largest = (table[c].to_numpy() for c in ("asks", "set_id", "component", "largest"))
        n = pc.list_value_length(table["elements"]).to_numpy().astype(np.int64)
        different, elements = np.unique(pc.list_flatten(table["elements"]).to_numpy(), return_inverse=True)
        starts = np.cumsum(n) - n
        found, merged, others = [], component.copy(), np.flatnonzero(~asks)
        for i in np.flatnonzero(asks):
            # Of two classes outside the largest component, only one asks for the other.
            apart = others[(merged[others] != merged[i]) & ((component[others] == largest[i]) | (ids[others] > ids[i]))]
            if len(apart):
                has = np.zeros(len(different), np.int64)
                has[elements[starts[i] : starts[i] + n[i]]] = 1
                shared = np.add.reduceat(has[elements], starts)[apart]
                linked = apart[100 * shared >= percent * (n[apart] + n[i] - shared)]
                found.append(_ordered(ids, _one_of_each(linked, merged, i), i))
        links = np.concatenate([np.empty((0, 2), np.int64), *found])
        return pa.table([links[:, 0], links[:, 1]], names=["a", "b"])

    return asking.unionByName(asked).groupBy("cluster", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def shingle_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id, group_id, text_hash) for each row of ``docs`` (doc_id, text).

    A document's set is its distinct shingles of ``width`` words (lower-cased, split at white
    space); fewer words make one shingle. Two documents are linked if their intersection is at
    least ``percent`` hundredths of their union. ``component_id`` is the smallest doc_id that
    links reach. A document without words has an empty set, and only itself. ``group_id`` tells
    components apart even where doc_ids repeat; it is null for documents without words.
    ``text_hash`` is Spark's xxhash64 of the text. Other columns are ignored."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def make():
        def described(batch: pa.RecordBatch) -> dict:
            sets = [(len(s), _set_id(s), set_sketch(s, percent)) for s in _sets(batch.column(1).to_pylist(), width)]
            n, ids, sketches = zip(*sets) if sets else ((), (), ())
            return {"doc_id": batch.column(0), "text_hash": batch.column(2), "n": pa.array(n, pa.int64()), "set_id": pa.array(ids, pa.int64()), "sketch": pa.array(sketches, pa.binary())}

        return described

    rows = stored(map_batches(docs, "doc_id long, text_hash long, n long, set_id long, sketch binary", make), "jaccard")
    # A set decides its size and sketch, so any row of a class will do for them.
    classes = stored(rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.first("sketch").alias("sketch")), "jaccard")

    def make_signatures():
        def signed(batch: pa.RecordBatch) -> dict:
            found = [(_set_id(s), set_signatures(s, percent)) for s in _sets(batch.column(0).to_pylist(), width)]
            ids = np.repeat(np.array([i for i, _ in found], dtype=np.int64), [len(s) for _, s in found])
            return {"signature": pa.array(np.concatenate([np.empty(0, np.uint64), *(s for _, s in found)]).view(np.int64)), "set_id": pa.array(ids)}

        return signed

    signed = map_batches(_of_speakers(docs, classes), "signature long, set_id long", make_signatures).repartition("signature")
    several = signed.groupBy("signature").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first <> last")
    shared = stored(signed.join(several.drop("last"), "signature").select("signature", "first", "set_id").distinct(), "jaccard")

    stars = shared.where("first <> set_id").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    about = F.struct("n", "sketch")
    of_a, of_b = (classes.select(F.col("set_id").alias(c), about.alias(f"about_{c}")) for c in ("a", "b"))
    stars = stored(stars.join(of_a, "a").join(of_b, "b").where(_can_link(F.col("about_a"), F.col("about_b"), percent)).select("a", "b"), "jaccard")
    links = stored(_verified(stars, docs, classes, width, percent), "jaccard")
    joined = connected_components(links)
    # What the first round joins leaves fewer pairs to the second, and few classes to compare in place.
    for _ in range(2):
        rest = stored(_remaining_pairs(shared, joined, classes, percent), "jaccard")
        more = stored(_verified(rest.select("a", "b").distinct(), docs, classes, width, percent), "jaccard")
        left_out = rest.where("unfinished is not null")
        shared = shared.join(left_out.select(F.col("unfinished").alias("signature")), "signature", "left_semi")
        if not more.isEmpty():
            links = links.unionByName(more)
            joined = connected_components(links)
    if not left_out.isEmpty():
        links = links.unionByName(stored(_joining_links(left_out.select("a", "b").distinct(), joined, docs, classes, width, percent), "jaccard"))
        joined = connected_components(links)

    # Each class with the smallest document of its component.
    grouped = classes.select("set_id", "doc_id").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = stored(grouped.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("group_id")), "jaccard")
    smallest = grouped.groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    named = grouped.select("set_id", "group_id").join(smallest, "group_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    result = rows.join(named, "set_id", "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), "group_id", "text_hash")
