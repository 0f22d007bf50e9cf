"""Token ids of whole texts, found word by word with a cache in each Python worker.

A byte-pair tokenizer that drops white space never merges across it, so a text's ids are
those of its words in order. Each distinct word is encoded once a worker; repeated words
cost a dictionary lookup. Texts for which this might differ from the tokenizers library
(special tokens in them, characters whose lower case depends on their neighbours, text
that isn't in composed form) go through the library as a whole.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import json
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words that a worker remembers; when full, the cache is emptied and fills again.
CACHED_WORDS = 500_000
#: Longer words are encoded each time, so that the cache stays small.
CACHED_LENGTH = 64

#: Python splits words at these control characters; the tokenizer doesn't.
_CONTROLS = "\x1c\x1d\x1e\x1f"
#: Up to here, the installed Unicode tables agree on what is a letter or number.
_OLD_SCRIPTS_END = "԰"


def _byte_letters() -> str:
    """How byte-level tokenizers write each of the 256 bytes: printable Latin-1 characters stand
    for themselves, the others for the characters from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = itertools.count(256)
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


class _Pieces(dict):
    """Token ids of each pre-token seen so far in words that have several, as bytes of type ``dtype``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        size = max(tokenizer.get_vocab().values(), default=0) + 1
        self.dtype = np.dtype("u2" if size <= 1 << 16 else "u4")
        self._tokenize = tokenizer.model.tokenize  # each look at ``model`` would make a new object
        self._codes = [i.tobytes() for i in np.arange(size, dtype=self.dtype)]
        self._letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        code = self.encode(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[piece] = code
        return code

    def encode(self, piece: str) -> bytes:
        """The ids of a pre-token, which isn't remembered."""
        text = piece if piece.isascii() and piece.isprintable() else codecs.charmap_decode(piece.encode(), "strict", self._letters)[0]
        return b"".join([self._codes[t.id] for t in self._tokenize(text)])


class WordCodes(dict):
    """Token ids of each word seen so far, as bytes of type ``dtype``."""

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self._pieces = _Pieces(self.tokenizer)
        self.dtype = self._pieces.dtype
        spec = json.loads(model)
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        self._pattern = _word_pattern(spec)

    def __missing__(self, word: str) -> bytes:
        if not word.isascii() and max(word) >= _OLD_SCRIPTS_END:
            code = self._whole(word)
        elif word.isalpha():
            code = self._pieces.encode(word)
        elif word[-1] in ".," and word[:-1].isalpha():
            code = self[word[:-1]] + self._pieces[word[-1]]
        else:
            code = b"".join([self._pieces[p] for p in self._pattern.findall(word)])
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = code
        return code

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def words(self, text: str) -> list[str] | None:
        """The words whose ids make up those of ``text``, or None if it must be encoded whole."""
        if (
            self._pattern is None
            or any(s in text for s in self._special)
            or any(c in text for c in _CONTROLS)
            or "Σ" in text
            or not unicodedata.is_normalized("NFC", text)
        ):
            return None
        return text.lower().split()

    def encode(self, text: str | None) -> bytes:
        """All ids of a text of any length. Null has none."""
        words = self.words(text or "")
        return self._whole(text) if words is None else b"".join(map(self.__getitem__, words))


def _word_pattern(spec: dict) -> regex.Pattern | None:
    """The pattern that cuts words into pre-tokens, if ``spec`` describes a tokenizer that
    composes, lower-cases, drops white space and then works on bytes; else None."""
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
        return None
    split, by_byte = cuts
    drops_space = steps[1]["pattern"] == {"Regex": r"\s+"} and split["behavior"] == "Removed" and split["invert"]
    if not drops_space or by_byte["add_prefix_space"] or by_byte["use_regex"] or "Regex" not in split["pattern"]:
        return None
    return regex.compile(split["pattern"]["Regex"])


@functools.lru_cache(maxsize=1)
def worker_codes(model: str) -> WordCodes:
    """This worker's cache for a tokenizer, kept from one task to the next."""
    return WordCodes(model)
