"""Vectorised word hashing over whole texts, shared by the operators on word shingles.

Texts are read as UTF-8 bytes. A word is a run of the bytes that an alphabet allows;
each word gets a 64-bit hash of its lower-cased bytes, and a shingle combines the
hashes of consecutive words. Nothing is ever cut: a text of any length is hashed whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

#: Texts are hashed together until they hold so many bytes.
BLOCK_BYTES = 1 << 18

_BYTES = np.arange(256)
#: Everything but space, tab and the other ASCII line and page breaks.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; no two inputs share an output."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))
_grown = {"up": _powers(_BASE, 2 * BLOCK_BYTES), "down": _powers(_INVERSE, 2 * BLOCK_BYTES)}


@dataclass
class Words:
    """Word hashes of several texts in order; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` has the place of each word in ``data``, the bytes of all texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    data: np.ndarray


def hash_words(texts: list[str | None], alphabet: np.ndarray) -> Words:
    """Hash the words of each text. Null and empty texts have none."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    if len(data) > len(_grown["up"]):
        _grown.update(up=_powers(_BASE, 2 * len(data)), down=_powers(_INVERSE, 2 * len(data)))
    inside = alphabet[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]  # the joining line breaks end every word
    text_starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _grown["up"][: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _grown["down"][starts])
    return Words(hashes, np.searchsorted(starts, text_starts), starts, data)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words (none if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= np.uint64(_BASE)
        total += hashes[k : k + n]
    return mix(total)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; fewer words than ``width`` count as one shingle."""
    words = hash_words(texts, SPACED)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        yield np.unique(shingles(words.hashes[a:b], min(width, max(1, b - a))))


def blocks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts, with the position of the first, in blocks of about ``BLOCK_BYTES``."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text or "") + 1
        if size >= BLOCK_BYTES:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held
