"""Signatures of sets such that similar sets share one, and sketches that tell sets apart.

Sets are dealt into bands by size, so that sets similar enough lie in the same or in
neighbouring bands. Within a band, similar sets differ in at most ``k`` elements. The
domain of elements is cut into groups of ``PARTS`` parts, so many that in some group two
such sets differ in at most ``LEFT_OUT`` elements. Leaving out the parts that hold these
leaves parts in which the sets are equal. A set therefore has one signature for each group
and each choice of parts to keep, made of the elements in the parts kept.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np

from formledger.llm.words import mix

PARTS, LEFT_OUT = 2, 1
_KEPT = list(combinations(range(PARTS), PARTS - LEFT_OUT))


def most_apart(size_sum: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Elements that two sets may differ in, if their sizes add up to ``size_sum`` and their
    intersection is at least ``percent`` hundredths of their union."""
    return size_sum * (100 - percent) // (100 + percent)


@functools.cache
def band_ends(percent: int) -> np.ndarray:
    """The largest set size of each band."""
    ends, size = [], 1
    while size < 1 << 50:
        ends.append(size * 100 // percent)
        size = ends[-1] + 1
    return np.array(ends)


def set_signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """All signatures of a set of 64-bit hashes, for its own band and the next. An empty set has none."""
    if not len(elements):
        return np.empty(0, dtype=np.uint64)
    ends, found, values = band_ends(percent), [], mix(elements)
    own = int(np.searchsorted(ends, len(elements)))
    for band in (own, own + 1):
        groups = most_apart(2 * int(ends[band]), percent) // (LEFT_OUT + 1) + 1
        sums = np.zeros(groups * PARTS, dtype=np.uint64)
        np.add.at(sums, elements % np.uint64(groups * PARTS), values)
        sums = sums.reshape(groups, PARTS)
        for choice, kept in enumerate(_KEPT):
            tags = np.uint64(band << 48 | choice << 40) + np.arange(groups, dtype=np.uint64)
            found.append(mix(sums[:, kept].sum(axis=1, dtype=np.uint64) + mix(tags)))
    return np.concatenate(found)


def set_sketch(elements: np.ndarray, percent: int) -> bytes:
    """Whether the set has an odd number of elements in each of many parts, a bit for each part."""
    ends = band_ends(percent)
    apart = most_apart(2 * int(ends[np.searchsorted(ends, max(1, len(elements)))]), percent)
    parts = 1 << max(6, (4 * apart).bit_length())
    odd = np.bincount((elements >> np.uint64(20) & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """A sketch, or rows of sketches, of as many bytes as asked for; sizes are powers of two."""
    while sketch.shape[-1] > size:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch
