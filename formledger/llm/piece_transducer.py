"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

Three parts are compiled from a model. The normaliser writes spaces as a visible mark and puts
one before the text. An automaton over all pieces gives, for each place in a text, every piece
that ends there: these are the arcs of the text composed with the pieces. Characters that no
piece has go through byte fallback.

Costs are those of the tropical semiring: they add up along a path, and the cheapest path wins.
- Unigram models: an arc costs the piece's negative log probability.
- Byte-pair models: an arc depends on the piece before it. It is free if merging, applied to
  both together, keeps them apart, and infinitely dear if it would join or recut them. A
  sequence in which merging keeps all neighbours apart is what merging the whole text gives,
  so the path of finite cost is SentencePiece's own result.

Only models that keep every character are supported (the identity normaliser). Those with a
character map are refused.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Collection
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
#: Text units that a task remembers; when full, the cache starts anew.
CACHED_UNITS = 300_000
#: The longest unit that it remembers.
CACHED_LENGTH = 64

_MODEL = sentencepiece_model_pb2.ModelProto
_PIECE, _TRAINER = _MODEL.SentencePiece, sentencepiece_model_pb2.TrainerSpec


class _Merges(dict):
    """For each piece, the merges that build it from characters, in order.

    Each is (rank, first part, last part), with the parts as they are after it; an infinite rank
    ends the list. Pieces that merging never builds have None."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self._ranks = ranks

    def __missing__(self, piece: str) -> list[tuple[float, str, str]] | None:
        parts, steps = list(piece), []
        while len(parts) > 1:
            rank, k = min((self._ranks.get(a + b, inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == inf:
                self[piece] = None
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            steps.append((rank, parts[0], parts[-1]))
        self[piece] = steps = [*steps, (inf, "", "")]
        return steps

    def keep_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        The merges of both run in order of rank, until one across their border comes first."""
        before, after = self[left], self[right]
        if not left or after is None:
            return after is not None
        i = j = 0
        last, first = left[-1], right[0]
        while True:
            across, a, b = self._ranks.get(last + first, inf), before[i][0], after[j][0]
            if across < a and across <= b:  # of equal merges the leftmost comes first
                return False
            if a == b == inf:
                return True
            if a <= b:
                last = before[i][2]
                i += 1
            else:
                first = after[j][1]
                j += 1


class _ArcsAfter(dict):
    """The cost of each piece after ``left``: nothing if merging keeps the two apart, else infinite."""

    def __init__(self, left: str, merges: _Merges):
        super().__init__()
        self._left, self._merges = left, merges

    def __missing__(self, piece: str) -> float:
        self[piece] = cost = 0.0 if self._merges.keep_apart(self._left, piece) else inf
        return cost


class _MergeCosts(dict):
    """For each piece, the costs of the pieces after it, in a byte-pair model."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._merges = _Merges({piece: -score for piece, score in scores.items()})

    def __missing__(self, left: str) -> _ArcsAfter:
        self[left] = arcs = _ArcsAfter(left, self._merges)
        return arcs


class _UnigramCosts(dict):
    """For each piece, the costs of the pieces after it, in a unigram model: always the same."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._same = {piece: -score for piece, score in scores.items()}

    def __missing__(self, left: str) -> dict[str, float]:
        return self._same


_COSTS = {_TRAINER.BPE: _MergeCosts, _TRAINER.UNIGRAM: _UnigramCosts}


def _alphabets(pieces: Collection[str]) -> list[str]:
    """The characters of all pieces but the mark, parted so that no piece has characters of two parts."""
    parts = {c: {c} for c in set("".join(pieces)) - {MARK}}
    for left, right in set().union(*(zip(p, p[1:]) for p in pieces)):
        if MARK not in (left, right) and parts[left] is not parts[right]:
            parts[left] |= parts[right]
            parts.update(dict.fromkeys(parts[right], parts[left]))
    return ["".join(sorted(part)) for c, part in sorted(parts.items()) if c == min(part)]


class PieceTransducer(dict):
    """Ids, as 32-bit integers, of each unit of text seen so far.

    A unit is a run of characters that pieces combine, such as letters or signs, with the spaces
    before it. No piece reaches across the edge of a unit, so a text's path is that of its units in
    order. A character that no piece has is a unit of its own."""

    def __init__(self, model: bytes):
        super().__init__()
        spec = _MODEL.FromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type not in _COSTS or not spec.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair and unigram models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep every character are supported")
        self._prefix = MARK if rules.add_dummy_prefix else ""
        normal = [(i, p.piece, p.score) for i, p in enumerate(spec.pieces) if p.type == _PIECE.NORMAL]
        self._pieces = {piece: i for i, piece, _ in normal}
        if any(MARK in p.lstrip(MARK) for p in self._pieces) or not set("".join(self._pieces)) <= self._pieces.keys():
            raise ValueError("only models whose pieces stay inside a word, and that have each character as a piece, are supported")
        self._costs = _COSTS[spec.trainer_spec.model_type]({piece: score for _, piece, score in normal})
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == _PIECE.BYTE}
        self._arcs = ahocorasick.Automaton()
        for piece in self._pieces:
            self._arcs.add_word(piece, (len(piece), piece))
        self._arcs.make_automaton()
        alphabets = _alphabets(self._pieces)
        runs = [f"[{re.escape(a)}]+" for a in sorted(alphabets, key=len, reverse=True) if len(a) > 1]
        runs += [f"[{re.escape(''.join(a for a in alphabets if len(a) == 1))}]"] * (len(runs) < len(alphabets))
        self._units = re.compile(f"{MARK}*(?:{'|'.join(runs)})|{MARK}+|.", re.DOTALL)

    def __missing__(self, unit: str) -> bytes:
        """The cheapest path through one unit.

        Arcs come in the order of the places where they end, so each place's cost is final
        before an arc leaves it. No arc lowers a cost, so one from a dearer place is passed over."""
        costs, path = [0.0, *[inf] * len(unit)], [""] * (len(unit) + 1)
        for end, (length, piece) in self._arcs.iter(unit):
            end += 1
            cost = costs[end - length]
            if cost < costs[end]:
                cost += self._costs[path[end - length]][piece]
                if cost < costs[end]:
                    costs[end], path[end] = cost, piece
        ids: list[int] = []
        at = len(unit)
        if costs[at] == inf:  # a character that no piece has
            ids, at = [self._bytes[b] for b in reversed(unit.encode())], 0
        while at:
            ids.append(self._pieces[path[at]])
            at -= len(path[at])
        code = array("i", reversed(ids)).tobytes()
        if len(unit) <= CACHED_LENGTH:
            if len(self) >= CACHED_UNITS:
                self.clear()
            self[unit] = code
        return code

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text of any length. Null and empty texts have none."""
        if not text:
            return np.empty(0, dtype=np.int32)
        units = self._units.findall(self._prefix + text.replace(" ", MARK))
        return np.frombuffer(b"".join(map(self.__getitem__, units)), dtype=np.int32)


def _written(piece: _PIECE) -> bytes:
    """What a piece stands for in a text; control pieces stand for nothing."""
    if piece.type == _PIECE.BYTE:
        return bytes([int(piece.piece[3:5], 16)])
    return piece.piece.replace(MARK, " ").encode() if piece.type == _PIECE.NORMAL else b""


class PieceReader:
    """The transducer read backwards: from ids to text."""

    def __init__(self, model: bytes):
        spec = _MODEL.FromString(model)
        written = [_written(p) for p in spec.pieces]
        first = [w.removeprefix(b" ") for w in written] if spec.normalizer_spec.add_dummy_prefix else written
        # The second half has each piece as it reads at the start of a text.
        self._written = pa.array([*written, *first], pa.binary())

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text that each list of ids stands for; null and empty lists have an empty text.

        The mark reads back as a space; bytes that aren't valid UTF-8 read back as replacement
        characters."""
        ends = lists.offsets.to_numpy()
        ids = lists.values.to_numpy()[ends[0] : ends[-1]].copy()
        ends = ends - ends[0]
        ids[ends[:-1][np.diff(ends) > 0]] += len(self._written) // 2
        pieces = self._written.take(pa.array(ids))
        if not len(ids):
            return pa.array([""] * len(lists), pa.string())
        edges = np.frombuffer(pieces.buffers()[1], np.int32)[: len(ids) + 1][ends]
        texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(edges), pieces.buffers()[2]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
