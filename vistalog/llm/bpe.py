"""Byte-level byte-pair encoding and decoding.

Each distinct pre-token is encoded once per worker and slice of texts.  A
segment tree over its byte positions stores, at every node, the smallest pair
rank below it and the leftmost position that has it.  The root names the next
merge; the merge changes two pairs of live neighbours and ends one, each a
point update along one path to the root.  Thousands of pre-tokens of about the
same length go through these steps side by side as array operations.

Defined results: a null or empty text has no ids and decodes to nothing.
Every text decodes to its own UTF-8 bytes, since each byte has an id.
"""

from __future__ import annotations

import base64
import hashlib
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vistalog.llm.pretokens import Ragged, gather, pretokens_of, text_slices
from vistalog.llm.text_arrays import portions

_NONE = np.int64(1) << 62
_PLACE_BITS = 31
#: Bytes of pre-tokens merged side by side.
SIDE_BY_SIDE = 1 << 18


class BytePairs:
    """A byte-level vocabulary: the bytes of each id, and the pairs that merge, by rank."""

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[int, int, int]], special: dict[str, int] | None = None):
        """``merges``: left id, right id and merged id, in order of rank; ``special``: at most one special token."""
        self.special = next(iter(special.items())) if special else None
        self.token_bytes = [b""] * (max([*ids.values(), *(special or {}).values()]) + 1)
        for token, i in ids.items():
            self.token_bytes[i] = token
        if self.special:
            self.token_bytes[self.special[1]] = self.special[0].encode()
        table = np.array(merges, dtype=np.int64)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys, kind="stable")
        # An open-addressing table: about one look per pair.
        self._slots = 1 << int(np.ceil(np.log2(len(keys) * 4)))
        self._keys = np.full(self._slots, -1, dtype=np.int64)
        self._ranks = np.zeros(self._slots, dtype=np.int64)
        waiting, keys_left = order, keys[order]
        slot = self._slot(keys_left)
        while len(waiting):
            free = self._keys[slot] < 0
            self._keys[slot[free]] = keys_left[free]
            placed = self._keys[slot] == keys_left
            self._ranks[slot[placed]] = waiting[placed]
            waiting, keys_left, slot = waiting[~placed], keys_left[~placed], (slot[~placed] + 1) & (self._slots - 1)
        self._merged = table[:, 2].copy()
        self._byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self.key = hashlib.sha256(table.tobytes() + repr(self.special).encode()).hexdigest()

    @classmethod
    def from_ranks(cls, path: str) -> BytePairs:
        """From a file of base64 tokens and ranks: any two tokens merge if their joined bytes are a token."""
        with open(path, "rb") as lines:
            ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}
        merges = []
        for token, i in sorted(ids.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                if (left := ids.get(token[:cut])) is not None and (right := ids.get(token[cut:])) is not None:
                    merges.append((left, right, i))
        return cls(ids, merges)

    @classmethod
    def from_json(cls, path: str) -> BytePairs:
        """From a tokenizer description with byte-level BPE, its merges and at most one special token."""
        with open(path, encoding="utf-8") as text:
            told = json.load(text)
        # Printable Latin-1 characters stand for their own bytes, the rest for 256 onwards in order.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in told["added_tokens"] if t["special"]}
        vocabulary = told["model"]["vocab"]
        ids = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"])
        return cls(ids, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], special)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) & (self._slots - 1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or :data:`_NONE`; an id of -1 is no neighbour."""
        keys = left << 32 | right
        slot = self._slot(keys)
        found = self._keys[slot]
        out = np.where((found == keys) & (left >= 0) & (right >= 0), self._ranks[slot], _NONE)
        on = np.flatnonzero((found != keys) & (found >= 0) & (left >= 0) & (right >= 0))
        while len(on):
            slot[on] = (slot[on] + 1) & (self._slots - 1)
            found = self._keys[slot[on]]
            hit = found == keys[on]
            out[on[hit]] = self._ranks[slot[on[hit]]]
            on = on[~hit & (found >= 0)]
        return out

    def _merge(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths after all merges of rows of byte ids, padded with -1 to a power of two."""
        rows, width = tokens.shape
        place = np.arange(width)
        after = np.broadcast_to(place + 1, tokens.shape).copy()
        before = np.broadcast_to(place - 1, tokens.shape).copy()
        tree = np.full((rows, 2 * width), _NONE)

        def leaves(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank = self._rank(left, right)
            return np.where(rank < _NONE, rank << _PLACE_BITS | at, _NONE)

        tree[:, width : 2 * width - 1] = leaves(tokens[:, :-1].ravel(), tokens[:, 1:].ravel(), np.tile(place[:-1], rows)).reshape(rows, -1)
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2

        def put(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + width
            tree[row, node] = value
            while node[0] > 1:
                value = np.minimum(value, tree[row, node ^ 1])
                node = node >> 1
                tree[row, node] = value

        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            best = tree[live, 1]
            at = best & ((1 << _PLACE_BITS) - 1)
            merged = self._merged[best >> _PLACE_BITS]
            gone = after[live, at]
            right = after[live, gone]
            tokens[live, at] = merged
            tokens[live, gone] = -1
            after[live, at] = right
            inner = right < width
            before[live[inner], right[inner]] = at[inner]
            following = np.where(inner, tokens[live, np.minimum(right, width - 1)], -1)
            put(live, gone, np.full(len(live), _NONE))
            put(live, at, leaves(merged, following, at))
            left = before[live, at]
            has = left >= 0
            if has.any():
                row, left = live[has], left[has]
                put(row, left, leaves(tokens[row, left], merged[has], left))
            live = live[tree[live, 1] < _NONE]
        stays = tokens >= 0
        return tokens[stays], stays.sum(axis=1)

    def encode(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each pre-token has."""
        token, token_id = self.special or (None, -1)
        raw = [p.encode() for p in pretokens]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        data = np.frombuffer(b"".join(raw) or b"\0", dtype=np.uint8)
        begins = np.cumsum(sizes) - sizes
        widths = np.maximum(4, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        special = np.fromiter((p == token for p in pretokens), dtype=bool, count=len(raw))
        lengths = np.zeros(len(raw), dtype=np.int64)
        ids, parts = [np.full(special.sum(), token_id)], [np.flatnonzero(special)]
        lengths[special] = 1
        for width in np.unique(widths).tolist():
            own = np.flatnonzero((widths == width) & ~special)
            step = max(1, SIDE_BY_SIDE // width)
            for k in range(0, len(own), step):
                part = own[k : k + step]
                places = np.arange(width)[None, :]
                inside = places < sizes[part, None]
                tokens = np.where(inside, self._byte_ids[data[np.where(inside, begins[part, None] + places, 0)]], -1)
                found, lengths[part] = self._merge(tokens)
                ids.append(found)
                parts.append(part)
        order = np.concatenate(parts)
        starts = np.zeros(len(raw), dtype=np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return gather(starts, lengths, np.concatenate(ids)), lengths

    def ragged(self) -> Ragged:
        """What this worker has encoded so far with this vocabulary."""
        if self.key not in _HELD:
            _HELD.clear()
            _HELD[self.key] = Ragged(self.encode)
        return _HELD[self.key]


_HELD: dict[str, Ragged] = {}


def encoded(pairs: BytePairs, texts: list[str]):
    """The ids of each text, with special strings in a text as the vocabulary has them."""
    held = pairs.ragged()
    for at, end in text_slices(texts):
        found = pretokens_of(texts[at:end], pairs.special and pairs.special[0])
        starts, lengths, values = held.rows_of(found)
        ids = gather(starts, lengths, values)
        ends = np.concatenate([[0], np.cumsum(lengths)])[found.first]
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            yield ids[a:b]


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids array<int>, decoded binary`` for each row of ``docs`` (``doc_id, text``).

    ``ranks_path`` is a file of base64 tokens and ranks, read here and sent
    along with the work, so executors need no copy of it.
    """
    pairs = BytePairs.from_ranks(ranks_path)

    def run(batches):
        for batch in portions(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = list(encoded(pairs, texts))
            decoded = [b"".join(map(pairs.token_bytes.__getitem__, row.tolist())) for row in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
                names=["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")
