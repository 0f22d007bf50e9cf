"""Restoring disguised words: digits and signs for letters, letters apart, letters repeated.

Writing is seen as a noisy channel. Each written character could stand for several letters;
these choices form a lattice, and the Viterbi algorithm finds the reading that is likeliest
under a language model of three characters, learned from the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: What reading a character as another costs, next to the language model's own costs (natural logarithms).
_SUBSTITUTED, _DROPPED = 1.0, 0.2

#: Symbols of the language model: anything between words, a to z, and letters beyond ASCII.
SYMBOLS = 28
_BETWEEN, _BEYOND = 0, 27
_BYTE_SYMBOL = np.zeros(256, dtype=np.int32)
_BYTE_SYMBOL[0x80:] = _BEYOND
for _i in range(26):
    _BYTE_SYMBOL[[0x41 + _i, 0x61 + _i]] = _i + 1

_SIGNS = re.escape("".join(STANDS_FOR))
_DISGUISED = re.compile(rf"[{_SIGNS}]+[^\W\d_]|[^\W\d_][0-9@$|+]|([^\W\d_])\1\1| |(?<=\w)[.*_-](?=\w)")
_LAST_LETTER = re.compile(r"[^\W\d_]([$@+])$")
_APART = re.compile(r" \w \w(?: \w)+(?= )")


def character_costs(docs: DataFrame) -> np.ndarray:
    """The language model: the cost of each symbol after each two, from all whole texts of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(b"  %b  " % (text.as_py() or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
                s = _BYTE_SYMBOL[data]
                counts += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["at", "n"])

    counts = np.full(SYMBOLS**3, 0.1)
    for r in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[r["at"]] += r["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def _symbol(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else _BEYOND if char.isalpha() else _BETWEEN


def _lattice(written: str) -> list[list[tuple[str, float]]]:
    """What each character, or run of one letter, may stand for, with the cost of reading it so."""
    slots = []
    for run in re.finditer(r"([^\W\d_])\1*|.", written, re.S):
        char, n = run[0][0], len(run[0])
        if char in STANDS_FOR:
            slots.append([(letter, _SUBSTITUTED) for letter in STANDS_FOR[char]])
        elif char.isalpha():
            kept = [(char * n, 0.0)] if n < 3 else []
            slots.append(kept + [(char * k, _DROPPED) for k in (1, 2) if k < n and n > 2])
        else:
            slots.append([(" ", 0.0), ("", _DROPPED)])
    return slots


def likeliest(written: str, costs: list) -> str:
    """The cheapest path through the lattice of ``written`` (lower case); ties go to the first reading."""
    best = {(_BETWEEN, _BETWEEN): (0.0, "")}
    for slot in [*_lattice(written), [(" ", 0.0)]]:
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (a0, b0), (cost0, text) in best.items():
            for letters, cost in slot:
                a, b, cost = a0, b0, cost0 + cost
                for char in letters:
                    c = _symbol(char)
                    cost += costs[a][b][c]
                    a, b = b, c
                if (a, b) not in reached or cost < reached[a, b][0]:
                    reached[a, b] = cost, text + letters
        best = reached
    return min(best.values())[1].strip()


def apart_letters(text: str) -> list[str]:
    """Runs of three or more single characters between spaces, as in ``w o r d``."""
    return [run[1:] for run in _APART.findall(f" {text} ".replace("\n", " "))]


def restored(token: str, costs: list) -> str:
    """The likeliest reading of a lower-case token or of a run of letters apart.

    Marks around it go, but a single sign at its end may stand for a letter. A token whose
    lattice has a single path is returned as it stands."""
    last = _LAST_LETTER.search(token)
    token = token.lstrip(".,;:!?'\"()[]{}<>#%&*-_|=/\\~^+").rstrip(".,;:!?'\"()[]{}<>#%&*-_|=/\\~^+$@")
    token += last[1] if last and token else ""
    return likeliest(token, costs) if _DISGUISED.search(token) and not token.isdigit() else token
