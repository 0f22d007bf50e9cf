"""A wavelet matrix: a sequence of token ids as one bit plane for each bit of an id.

The top bits of all ids, in order, are the first plane. Ids with a 0 there then come
before those with a 1, each kind in its order, and the next bit of this new order is the
next plane, and so on. Ids are numbered anew within each matrix, so that it has only as many
planes as its different ids need. Counting ones up to a place in a plane leads from one plane to the
next, and finding the k-th one leads back. Running counts are stored with the planes, so single
ids, counts of an id in a range, and the places of an id are all found without unpacking the
sequence.
"""

from __future__ import annotations

import struct

import numpy as np

#: A running count of ones is kept for every so many bits.
_STEP = 512
#: Places found at a time.
_SELECTED = 4096
_HEADER = struct.Struct("<QII")


class WaveletMatrix:
    def __init__(self, size: int, alphabet: np.ndarray, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.size, self._alphabet, self._planes, self._ranks = size, alphabet, planes, ranks
        self._zeros = [size - int(r[-1]) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Of unsigned ids of at most 32 bits."""
        alphabet = np.flatnonzero(np.bincount(ids)).astype(np.uint32)
        number = np.zeros(int(alphabet[-1]) + 1 if len(alphabet) else 0, dtype=ids.dtype)
        number[alphabet] = np.arange(len(alphabet))
        bits = max(0, len(alphabet) - 1).bit_length()
        planes, ranks, order = [], [], number[ids]
        for shift in range(bits - 1, -1, -1):
            ones = (order & order.dtype.type(1 << shift)) != 0
            plane = np.packbits(ones, bitorder="little")
            planes.append(plane)
            ranks.append(_running_ones(plane))
            order = np.concatenate((order.compress(~ones), order.compress(ones)))  # masks as indices take four times as long
        return cls(len(ids), alphabet, planes, ranks)

    def to_bytes(self) -> bytes:
        """The different ids, the running counts and the planes, in this order."""
        return b"".join([_HEADER.pack(self.size, len(self._planes), len(self._alphabet)), *map(np.ndarray.tobytes, (self._alphabet, *self._ranks, *self._planes))])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        """Views into ``data``: nothing is computed or copied."""
        size, bits, different = _HEADER.unpack_from(data)
        alphabet = np.frombuffer(data, np.uint32, different, _HEADER.size)
        start, counts, width = _HEADER.size + alphabet.nbytes, -(-size // _STEP) + 1, (size + 7) // 8
        ranks = [np.frombuffer(data, np.uint32, counts, start + k * counts * 4) for k in range(bits)]
        start += bits * counts * 4
        return cls(size, alphabet, [np.frombuffer(data, np.uint8, width, start + k * width) for k in range(bits)], ranks)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // _STEP
        rest = self._planes[level][block * _STEP // 8 : (end + 7) // 8]
        count = int(self._ranks[level][block])
        if len(rest):
            count += int(np.bitwise_count(rest[:-1]).sum()) + (int(rest[-1]) & ((1 << ((end - 1) % 8 + 1)) - 1)).bit_count()
        return count

    def _select(self, level: int, one: bool, order: np.ndarray) -> np.ndarray:
        """Where the ones (or zeros) of a plane stand that come after ``order`` others of their kind."""
        before = self._ranks[level].astype(np.int64)
        if not one:
            before = np.minimum(np.arange(len(before)) * _STEP, self.size) - before
        block = np.searchsorted(before, order, side="right") - 1
        plane, found = self._planes[level], [np.empty(0, np.int64)]
        bytes_of = np.arange(_STEP // 8)
        for i in range(0, len(order), _SELECTED):  # only the blocks that hold them are unpacked
            own = block[i : i + _SELECTED]
            held = plane[np.minimum(own[:, None] * len(bytes_of) + bytes_of, len(plane) - 1)]
            bits = np.unpackbits(held, axis=1, bitorder="little") == one
            earlier = np.cumsum(bits, axis=1, dtype=np.int32) <= (order[i : i + _SELECTED] - before[own])[:, None]
            found.append(own * _STEP + earlier.sum(axis=1))
        return np.concatenate(found)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, place: int) -> int:
        """The id at a place, from 0."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        found = 0
        for level, zeros in enumerate(self._zeros):
            ones = self._ones(level, place)
            bit = int(self._planes[level][place // 8]) >> (place % 8) & 1
            place = zeros + ones if bit else place - ones
            found = found << 1 | bit
        return int(self._alphabet[found])

    def _number(self, token: int) -> int | None:
        """The number of an id within this matrix; None if it doesn't occur."""
        at = int(np.searchsorted(self._alphabet, token))
        return at if at < len(self._alphabet) and self._alphabet[at] == token else None

    def _range(self, number: int, start: int, end: int) -> tuple[int, int]:
        """Where the ids of one number from ``[start, end)`` stand after the last plane."""
        bits = len(self._planes)
        for level, zeros in enumerate(self._zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (zeros + a, zeros + b) if number >> (bits - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs in ``[start, end)``."""
        number = self._number(token)
        if number is None:
            return 0
        a, b = self._range(number, start, self.size if end is None else end)
        return b - a

    def places(self, token: int) -> np.ndarray:
        """Every place at which an id occurs, in ascending order."""
        number = self._number(token)
        if number is None:
            return np.empty(0, dtype=np.int64)
        a, b = self._range(number, 0, self.size)
        at = np.arange(a, b)
        for level in range(len(self._planes) - 1, -1, -1):
            one = number >> (len(self._planes) - 1 - level) & 1
            at = self._select(level, bool(one), at - (self._zeros[level] if one else 0))
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        kind = np.uint16 if len(self._planes) <= 16 else np.uint32
        order = np.zeros(self.size, dtype=kind)
        for level in range(len(self._planes) - 1, -1, -1):
            ones = np.unpackbits(self._planes[level], count=self.size, bitorder="little").view(bool)
            zeros, above = self._zeros[level], np.empty_like(order)
            order[zeros:] |= kind(1 << (len(self._planes) - 1 - level))
            above[np.flatnonzero(~ones)] = order[:zeros]
            above[np.flatnonzero(ones)] = order[zeros:]
            order = above
        return self._alphabet[order]


def _running_ones(plane: np.ndarray) -> np.ndarray:
    """Ones before each block of ``_STEP`` bits, and in all."""
    per_block = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), _STEP // 8), dtype=np.int64) if len(plane) else []
    return np.concatenate(([0], np.cumsum(per_block, dtype=np.int64))).astype(np.uint32)
