"""Hard negatives for contrastive training, found through angles to reference directions.

Each vector's norm and its angles to a few reference directions are stored with it. If an
anchor and a row have the angles a and b to some direction, then the angle between them is
at least ``|a - b|`` and at most ``a + b``. All directions together give the cosine an
interval, which the two norms turn into bounds on the inner product. Only rows whose bounds
reach into the scores that an anchor looks for are scored exactly, in integers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formledger.llm.tables import map_batches, stored
from formledger.llm.vectors import arrays, matrix, usable_vectors

#: Reference directions, and the vectors that they are chosen from.
DIRECTIONS, CHOSEN_FROM = 16, 4_096
#: Rows and anchors that one task compares at a time.
ROWS, ANCHORS = 16_384, 2_048
#: Share of the product of two norms by which bounds are widened, well above the rounding of angles.
SLACK = 1e-6
#: Larger numbers take no part: their inner products may not fit into 64 bits.
LARGEST = 1 << 27
#: Below this, sums of products of floating-point numbers are exact integers.
_EXACT = float(1 << 53)

Found = tuple[np.ndarray, np.ndarray]


def choose_directions(vectors: np.ndarray, count: int = DIRECTIONS, rounds: int = 8) -> np.ndarray:
    """Unit vectors spread over the directions in which the vectors lie, as columns."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = (vectors / np.where(norms > 0, norms, 1))[norms[:, 0] > 0]
    if not len(unit):
        return np.eye(vectors.shape[1])[:, :1]
    chosen, nearest = [unit[0]], unit @ unit[0]
    for _ in range(min(count, len(unit)) - 1):  # the vector farthest from all chosen ones comes next
        chosen.append(unit[np.argmin(nearest)])
        nearest = np.maximum(nearest, unit @ chosen[-1])
    centres = np.array(chosen)
    for _ in range(rounds):
        own = np.argmax(unit @ centres.T, axis=1)
        sums = np.array([unit[own == c].sum(axis=0) for c in range(len(centres))])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return centres.T


def find_angles(vectors: np.ndarray, directions: np.ndarray) -> Found:
    """The norm of each vector and its angles to the directions; a zero vector's angles are 0."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ directions / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(np.where(norms[:, None] > 0, cosines, 1), -1, 1))


class Block:
    """Rows in order of their labels, with what bounds their inner products."""

    def __init__(self, rows: pa.Table):
        order = np.argsort(rows["label"].to_numpy(), kind="stable")
        self.ids, self.labels, self.norms = (rows[name].to_numpy()[order] for name in ("vec_id", "label", "norm"))
        # Angles are compared direction by direction, so those to one direction lie side by side.
        self.x, self.angles = matrix(rows["x"])[order], np.asfortranarray(matrix(rows["angles"])[order])
        self.exact = self.x.astype(float) if len(rows) and self.norms.max() ** 2 < _EXACT else self.x

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def bounds(self, at: slice, norm: float, angles: np.ndarray) -> Found:
        """The least and the greatest inner product that each row may have with an anchor."""
        apart, together = np.abs(self.angles[at] - angles).max(axis=1), self.angles[at] + angles
        apart_at_most = np.minimum(together.min(axis=1), 2 * np.pi - together.max(axis=1))
        size = self.norms[at] * norm
        return size * (np.cos(apart_at_most) - SLACK) - SLACK, size * (np.cos(apart) + SLACK) + SLACK

    def score(self, at: np.ndarray, anchor: np.ndarray, norm: float) -> np.ndarray:
        """Exact inner products of the rows ``at`` with an anchor."""
        if self.exact.dtype == float and norm**2 < _EXACT:
            anchor = anchor.astype(float)
            many = len(at) > len(self.exact) // 4  # copying them would take longer than scoring all rows
            return ((self.exact @ anchor)[at] if many else self.exact[at] @ anchor).astype(np.int64)
        return self.x[at] @ anchor


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def nearest_alike(block: Block, anchor: dict, k: int) -> Found:
    """Ids and scores of the ``k`` rows with the anchor's label that score highest, without itself."""
    alike = block.of_label(anchor["label"])
    at = np.arange(alike.start, alike.stop)
    if not len(at):
        return at, at
    upper = block.bounds(alike, anchor["norm"], anchor["angles"])[1]
    upper[block.ids[at] == anchor["vec_id"]] = -np.inf
    if len(at) > k:  # no row whose bound lies below the k-th of some exact scores can be among the best
        first = np.argpartition(-upper, k - 1)[:k]
        upper_needed = block.score(at[first], anchor["x"], anchor["norm"]).min()
        at = at[(upper >= upper_needed) & (upper > -np.inf)]
    else:
        at = at[upper > -np.inf]
    scores = block.score(at, anchor["x"], anchor["norm"])
    top = best(scores, block.ids[at], k)
    return block.ids[at][top], scores[top]


def nearest_unlike(block: Block, anchor: dict, low: int, high: int, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each positive of the anchor, the ``k`` highest-scoring rows of other labels within its window of scores."""
    windows = [(p["vec_id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor["positives"]]
    windows = [w for w in windows if w[2] <= w[3]]
    if not windows or not len(block.ids):
        return
    lower, upper = block.bounds(slice(None), anchor["norm"], anchor["angles"])
    reached = (upper >= min(w[2] for w in windows)) & (lower <= max(w[3] for w in windows))
    reached[block.of_label(anchor["label"])] = False
    at = np.flatnonzero(reached)
    scores = block.score(at, anchor["x"], anchor["norm"])
    for positive, score, least, most in windows:
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        top = inside[best(scores[inside], block.ids[at[inside]], k)]
        yield positive, score, block.ids[at[top]], scores[top]


def _meet(rows: DataFrame, n: int, anchors: DataFrame, n_anchors: int, find: Callable[[Block, dict], Iterator[tuple]], schema: str) -> DataFrame:
    """Compare every anchor with every row, in blocks of fixed size. ``find`` yields columns of equal length."""
    row_blocks, anchor_blocks = max(1, -(-n // ROWS)), max(1, -(-n_anchors // ANCHORS))

    def split(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit(own), "vec_id"), F.lit(blocks)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    names, types = zip(*(field.split() for field in schema.split(", ")))

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        block, found = Block(rows), [[np.empty(0, np.int64)] for _ in names]
        vectors, angles = matrix(anchors["x"]), matrix(anchors["angles"])
        others = anchors.drop_columns(["x", "angles"]).to_pylist()
        for anchor, x, own in zip(others, vectors, angles):
            for columns in find(block, anchor | {"x": x, "angles": own}):
                for held, values in zip(found, np.broadcast_arrays(*columns)):
                    held.append(values)
        return pa.table({name: pa.array(np.concatenate(held), pa.int64()) for name, held in zip(names, found)})

    assert set(types) == {"long"}
    left = split(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("row_block", "anchor_block")
    right = split(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("row_block", "anchor_block")
    return left.cogroup(right).applyInArrow(compare, schema)


def _ranked(found: DataFrame, keys: list[str], score: str, own_id: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), own_id))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): hard negatives of each anchor.

    ``vectors`` has vec_id, label (integers) and x, an array of integers; ``is_anchor`` chooses the
    anchors among its rows by their vec_id. A score is the inner product with the anchor. An anchor's
    ``positives`` are the rows of its label that score highest. For each of them, the negatives are the
    ``negatives`` highest-scoring rows of other labels with at least ``low`` and at most ``high`` percent of
    its score. Ties go to the smaller id.

    Rows with a null id, label or vector take no part, nor do those with a null or with a number of
    ``LARGEST`` or more in size, or of another length than most. Of several rows with one id, the one with
    the smallest label and vector counts. Zero vectors score 0. Other columns are ignored."""
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    named = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("x").cast("array<long>")).where("vec_id IS NOT NULL AND label IS NOT NULL")
    named = usable_vectors(named, "x").where(F.forall("x", lambda c: F.abs(c) < LARGEST))
    known = stored(named.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*"), "negatives")
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CHOSEN_FROM).select("x").collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], result)
    directions = choose_directions(np.array([r["x"] for r in sample], dtype=float))

    def measure():
        def convert(batch: pa.RecordBatch) -> dict | None:
            if not len(batch):
                return None
            norms, angles = find_angles(matrix(batch["x"]).astype(float), directions)
            return {"vec_id": batch["vec_id"], "label": batch["label"], "x": batch["x"], "norm": norms, "angles": arrays(angles)}

        return convert

    rows = stored(map_batches(known, "vec_id long, label long, x array<long>, norm double, angles array<double>", measure), "negatives")
    n, n_anchors = rows.agg(F.count("*"), F.count(F.when(is_anchor, 1))).first()
    anchors = rows.where(is_anchor)

    def alike(block: Block, anchor: dict) -> Iterator[tuple]:
        yield anchor["vec_id"], *nearest_alike(block, anchor, positives)

    found = _meet(rows, n, anchors, n_anchors, alike, "anchor_id long, positive_id long, score long")
    few = _ranked(found, ["anchor_id"], "score", "positive_id", positives)
    lists = few.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("vec_id"), "score")).alias("positives"))
    searching = stored(anchors.join(lists.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "negatives")

    def unlike(block: Block, anchor: dict) -> Iterator[tuple]:
        for found in nearest_unlike(block, anchor, low, high, negatives):
            yield anchor["vec_id"], *found

    found = _meet(rows, n, searching, n_anchors, unlike, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select(*[field.split()[0] for field in result.split(", ")])
