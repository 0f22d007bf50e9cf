"""Nearest vectors by inner product, through binary codes indexed by their substrings.

Vectors are lifted to equal length, so that the largest inner product is the smallest
angle, and turned into codes by rotations learned so that each bit keeps as much as
possible. A code is cut into substrings, and rows are indexed by the value of each. If two
codes differ in at most ``radius`` bits, then in some substring they differ in at most
``radius // substrings``: looking up all such values finds every code within the radius.
The vectors found are then ranked by their exact inner products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formledger.llm.tables import stored

#: Bits of a code, and of each substring.
BITS, SUBSTRING = 128, 8
#: Vectors that the rotations are learned from.
LEARNED_VECTORS = 20_000
#: The least radius searched without a given one, the share of true neighbours that it must
#: hold among the learned vectors, and the queries that this is measured on.
LEAST_RADIUS, HELD, PROBES = 60, 0.99, 500
#: Rows and queries that one task compares at a time.
ROWS, QUERIES = 16_384, 4_096
#: Share of the product of two lengths that rounding may add to an inner product, with room to spare.
ROUNDING = 1e-9

_WORDS = BITS // 64
_VALUES = np.arange(1 << SUBSTRING, dtype=np.uint8)


@dataclass
class Coder:
    """Codes are the signs of ``(lifted vector - mean) @ rotation``."""

    longest: float
    mean: np.ndarray
    rotation: np.ndarray

    def _code(self, lifted: np.ndarray) -> np.ndarray:
        return np.packbits(lifted @ self.rotation > 0, axis=1)

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        return self._code(_lift(vectors, self.longest) - self.mean)

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return self._code(np.column_stack((vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors)))))


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled into the unit ball, with one more component that brings each to length 1."""
    scaled = vectors / longest
    return np.column_stack((scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))))


def learn_codes(vectors: np.ndarray, longest: float, rounds: int = 30) -> Coder:
    """Learn rotations of the vectors' principal directions that bring them close to their own signs.

    Each rotation gives as many bits as there are dimensions; several fill a code."""
    lifted = _lift(vectors, longest)
    mean = lifted.mean(axis=0)
    centred, size, rng = lifted - mean, lifted.shape[1], np.random.default_rng(11)
    _, directions = np.linalg.eigh(centred.T @ centred)
    found, projected = [], centred @ directions
    for _ in range(-(-BITS // size)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ centred @ directions)
            turn = (left @ right).T
        found.append(directions @ turn)
    return Coder(longest, mean, np.concatenate(found, axis=1)[:, :BITS])


def learn_radius(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, coder: Coder, k: int) -> int:
    """The radius that holds nearly all of the ``k`` true neighbours that queries have among the vectors.

    Where vectors share a strong direction, the codes of true neighbours differ in more bits.
    In a larger table neighbours are closer, so a radius learned from a sample is wide enough."""
    codes, apart = coder.rows(vectors).view(np.uint64), [np.empty(0, int)]
    for query_id, query, code in zip(query_ids, queries, coder.queries(queries).view(np.uint64)):
        others = np.flatnonzero(ids != query_id)
        best = others[np.argsort(-(vectors[others] @ query))[:k]]
        apart.append(np.bitwise_count(codes[best] ^ code).sum(axis=1))
    apart = np.concatenate(apart)
    return max(LEAST_RADIUS, int(np.ceil(np.quantile(apart, HELD)))) if len(apart) else LEAST_RADIUS


def _lookup(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each substring and value, a bitmap of the rows whose substring is near enough to it."""
    substrings, near = codes.shape[1], radius // codes.shape[1]
    rows = np.zeros((substrings, 1 << SUBSTRING, -(-len(codes) // 8)), dtype=np.uint8)
    for s in range(substrings):
        exact = np.zeros((1 << SUBSTRING, len(codes)), dtype=bool)
        exact[codes[:, s], np.arange(len(codes))] = True
        rows[s] = np.packbits(exact, axis=1)
        for _ in range(min(near, SUBSTRING)):  # each time, values take in the rows of those that differ in one bit
            closer = rows[s].copy()
            for bit in range(SUBSTRING):
                rows[s] |= closer[_VALUES ^ (1 << bit)]
    return rows


def _apart(words: np.ndarray, at: np.ndarray, own: np.ndarray) -> np.ndarray:
    """In how many bits the codes ``at`` differ from one. Codes are held by word: the first words of all, then the second."""
    return sum(np.bitwise_count(word[at] ^ value) for word, value in zip(words, own))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, coder: Coder, radius: int, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest rows of a block to each query: query ids, row ids, inner products.

    Where fewer than ``k`` codes lie within the radius, it widens to the ``k``-th nearest code."""
    row_codes, query_codes = coder.rows(vectors), coder.queries(queries)
    lookup, words = _lookup(row_codes, radius), np.ascontiguousarray(row_codes.view(np.uint64).T)
    found = [[], [], []]
    for query_id, query, code in zip(query_ids, queries, query_codes):
        bitmap = np.bitwise_or.reduce(lookup[np.arange(len(code)), code], axis=0)
        at = np.flatnonzero(np.unpackbits(bitmap, count=len(ids)))
        own = code.view(np.uint64)
        at = at[_apart(words, at, own) <= radius]
        at = at[ids[at] != query_id]
        if len(at) < k:
            at = np.flatnonzero(ids != query_id)
            apart = _apart(words, at, own)
            if len(at) > k:
                at = at[apart <= np.partition(apart, k - 1)[k - 1]]
        if len(at) > k:  # a matrix product is fast and rules out most rows, but may score equal vectors differently
            rough = (vectors @ query)[at]
            slack = ROUNDING * coder.longest * np.linalg.norm(query)
            at = at[rough >= np.partition(rough, len(at) - k)[len(at) - k] - slack]
        score = (vectors[at] * query).sum(axis=1)
        best = np.lexsort((ids[at], -score))[:k]
        for held, values in zip(found, (np.full(len(best), query_id), ids[at][best], score[best])):
            held.append(values)
    return tuple(np.concatenate([np.empty(0, t), *f]) for f, t in zip(found, (np.int64, np.int64, float)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, radius: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query, ties to the smaller id.

    ``vectors`` has vec_id and embedding; ``is_query`` chooses the queries among its rows. Vectors
    that are null or zero, or hold a null or a number that isn't finite, take no part, nor do those
    of another length than most. Of several vectors with one id, the smallest counts. Other columns are
    ignored. Rows and queries are compared in blocks of fixed size. Without ``radius``, one is
    learned from the vectors."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    known = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable)
    lengths = known.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    known = stored(known.where(F.size("embedding") == lengths["size"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "nearest")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, n_queries, longest = known.agg(F.count("*"), F.count(F.when(is_query, 1)), F.sqrt(F.max(square))).first()
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(LEARNED_VECTORS).collect()
    learned = np.array([r["embedding"] for r in sample], dtype=float)
    coder = learn_codes(learned, longest)
    if radius is None:
        probes = known.where(is_query).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).collect()
        queried = np.array([r["embedding"] for r in probes], dtype=float).reshape(-1, learned.shape[1])
        radius = learn_radius(np.array([r["vec_id"] for r in sample]), learned, np.array([r["vec_id"] for r in probes]), queried, coder, k)

    def split(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit(own), "vec_id"), F.lit(blocks)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    row_blocks, query_blocks = -(-n // ROWS), max(1, -(-n_queries // QUERIES))
    rows = split(known, "x", row_blocks, "y", query_blocks).groupBy("x", "y")
    queries = split(known.where(is_query), "y", query_blocks, "x", row_blocks).groupBy("x", "y")

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(rows) and len(queries):
            found = search_block(rows["vec_id"].to_numpy(), _matrix(rows["embedding"]), queries["vec_id"].to_numpy(), _matrix(queries["embedding"]), coder, radius, k)
        return pa.table([pa.array(v, t) for v, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    found = rows.cogroup(queries).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
