"""Pre-tokens of many texts at once: the pieces that byte-level BPE encodes on their own.

The usual split pattern of byte-level vocabularies,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

only looks at the class of each character and its neighbours, so the places
where it cuts can be computed for a slice of texts with a few array
operations.  Each distinct pre-token is then looked up once per slice.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd

from vistalog.llm.text_arrays import RunHashes

LETTER, NUMBER, OTHER, WHITE = 0, 1, 2, 3
#: What \s matches besides the separators of Unicode's category Z.
WHITE_CONTROLS = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Characters of text handled at a time.
SLICE_CHARACTERS = 1 << 20

_random = np.random.default_rng(4099)
#: Random codes for the low 16 bits of a character and for what lies above.
_LOW = _random.integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HIGH = _random.integers(1, 2**63, 0x11, dtype=np.uint64) * np.uint64(2)


@cache
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER, "Z": WHITE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[WHITE_CONTROLS] = WHITE
    return table


@dataclass
class PreTokens:
    """The pre-tokens of a slice of texts; text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    text: str
    starts: np.ndarray  # of each pre-token, in characters; one more entry at the end
    first: np.ndarray
    hashes: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes, where each is found, and each pre-token's place among them."""
        places, keys = pd.factorize(self.hashes)
        where = np.empty(len(keys), dtype=np.int64)
        where[places] = np.arange(len(places))
        return keys, where, places

    def string(self, k: int) -> str:
        return self.text[self.starts[k] : self.starts[k + 1]]


def _cuts(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """True where a pre-token begins; ``edges`` are the begins of texts, which never share one."""
    n = len(codes)
    kind = character_classes()[codes]
    edge = np.zeros(n + 1, dtype=bool)
    edge[edges] = True
    edge[n] = True
    white = kind == WHITE
    cut = edge[:n].copy()
    cut[1:] |= kind[1:] != kind[:-1]
    # The last white-space character before a word leaves its run; a plain space then joins the word.
    before_word = np.zeros(n, dtype=bool)
    before_word[:-1] = white[:-1] & ~white[1:] & ~edge[1:n]
    cut |= before_word
    joins = np.flatnonzero(before_word & (codes == 0x20)) + 1
    cut[joins] = False
    # An apostrophe that begins a pre-token of its own takes a contraction's letters along.
    lone = np.flatnonzero((codes[:-1] == 0x27) & cut[:-1] & (kind[1:] == LETTER) & ~edge[1:n])
    for ending in sorted(CONTRACTIONS, key=len):
        size = len(ending)
        at = lone[lone + size < n]
        for k, letter in enumerate(ending, 1):
            at = at[(codes[at + k] == ord(letter)) & ~edge[at + k]]
        cut[at + 1] = False
        after = at + size + 1
        after = after[after < n]
        cut[after] = True
    return cut


def pretokens_of(texts: list[str], special: str | None = None) -> PreTokens:
    """Pre-tokens of ``texts``; each occurrence of ``special`` is one of its own and parts its neighbours."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    text = "".join(texts)
    if not text:
        return PreTokens(text, np.zeros(1, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint64))
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    edges = begins[begins < len(codes)]
    apart = []
    if special and special in text:
        for i, one in enumerate(texts):
            at = one.find(special)
            while at >= 0:
                apart.append(int(begins[i]) + at)
                at = one.find(special, at + len(special))
        ends = np.array(apart) + len(special)
        edges = np.union1d(edges, np.concatenate([apart, ends[ends < len(codes)]]).astype(np.int64))
    cut = _cuts(codes, edges)
    for at in apart:
        cut[at + 1 : at + len(special)] = False
    starts = np.flatnonzero(cut)
    first = np.searchsorted(starts, begins)
    starts = np.append(starts, len(codes))
    values = _LOW[codes & 0xFFFF]
    if (high := np.flatnonzero(codes > 0xFFFF)).size:
        values[high] += _HIGH[codes[high] >> 16]
    return PreTokens(text, starts, first, RunHashes(values).of(starts[:-1], starts[1:]))


def text_slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about :data:`SLICE_CHARACTERS` together, or of one longer text."""
    at, held = 0, 0
    for i, text in enumerate(texts):
        if i > at and held + len(text) > SLICE_CHARACTERS:
            yield at, i
            at, held = i, 0
        held += len(text)
    if at < len(texts):
        yield at, len(texts)


class Ragged:
    """Integer rows of different lengths, found again by a 64-bit key.

    Holds what was worked out for pre-tokens already met.  When more than
    ``most`` rows are held it begins anew, so memory stays bounded; results
    never depend on what is held.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 500_000):
        self._encode, self._most = encode, most
        self._clear()

    def _clear(self) -> None:
        self._places: dict[int, int] = {}
        self._values = np.zeros(1 << 16, dtype=np.uint32)
        self._starts = np.zeros(1 << 16, dtype=np.int64)
        self._rows = 0

    @staticmethod
    def _room(array: np.ndarray, needed: int) -> np.ndarray:
        return array if needed <= len(array) else np.concatenate([array, np.zeros(max(needed, len(array)), array.dtype)])

    def rows_of(self, found: PreTokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pre-token its row's start and length, and the values they point into."""
        keys, where, inverse = found.distinct()
        if self._rows + len(keys) > self._most:
            self._clear()
        places = self._places
        listed = keys.tolist()
        rows = np.array(list(map(places.get, listed, repeat(-1))), dtype=np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            values, lengths = self._encode([found.string(k) for k in where[new].tolist()])
            begin, count = int(self._starts[self._rows]), len(lengths)
            self._values = self._room(self._values, begin + len(values))
            self._starts = self._room(self._starts, self._rows + count + 1)
            self._values[begin : begin + len(values)] = values
            self._starts[self._rows + 1 : self._rows + count + 1] = begin + np.cumsum(lengths)
            rows[new] = np.arange(self._rows, self._rows + count)
            places.update(zip(keys[new].tolist(), rows[new].tolist(), strict=True))
            self._rows += count
        starts, lengths = self._starts[rows], self._starts[rows + 1] - self._starts[rows]
        return starts[inverse], lengths[inverse], self._values


def gather(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The rows at ``starts`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
