"""Packs tokenised documents into as few fixed-length sequences as possible.

How documents pack depends only on how many pieces there are of each length,
and there are at most as many lengths as tokens in a sequence.  So one pass
tokenises the documents and cuts long ones, a grouping counts the lengths, and
the packing itself is worked out on that short list, exactly as for the single
pieces, however many there are:

1. **Dominance.**  A set that holds a piece and is at least as good as every
   other set with that piece is fixed for good: a piece and one that fills its
   room exactly; a piece that nothing fits beside; a piece with its largest
   possible partner where no two others fit.  These never cost a sequence.
2. **Best fit, longest first,** for what remains.

Each piece then finds its sequence by its length and its number among the
pieces of that length.

Defined results: a null or empty text is one piece that holds the end mark
alone.  Repeated rows are packed each on their own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistalog.llm.bpe import BytePairs, encoded
from vistalog.llm.text_arrays import portions
from vistalog.operators.components import settle

END_ID = 0
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"

#: Sets of pieces that fill one sequence, and how many sequences are filled so.
Fills = list[tuple[list[tuple[int, int]], int]]


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """:data:`PIECES` of each row; ``nth`` numbers the pieces of one length within task ``part``."""
    pairs = BytePairs.from_json(tokenizer_path)

    def cut(batches):
        part = TaskContext.get().partitionId()
        met = np.zeros(capacity + 1, dtype=np.int64)
        for batch in portions(batches):
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded(pairs, texts), strict=True):
                ids = np.append(ids, END_ID).astype("<u4")
                end = (len(ids) - 1) % capacity + 1
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), part, int(met[end - start])))
                    met[end - start] += 1
                    start, end = end, end + capacity
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fix_dominating(counts: np.ndarray, capacity: int) -> Fills:
    """Takes sets that no better packing needs to break up out of ``counts`` (pieces by length)."""
    fixed: Fills = []
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                room = capacity - length
                counts[length] -= 1
                fitting = np.flatnonzero(counts[: room + 1])
                counts[length] += 1
                if not len(fitting):
                    # What does not fit beside one piece of this length fits beside none.
                    alone = int(counts[length])
                    fixed.append(([(length, 1)], alone))
                    counts[length] = 0
                    changed = True
                    break
                partner, least = int(fitting[-1]), int(fitting[0])
                spare = int(counts[least]) - (least == length)
                next_least = least if spare > 1 else int(fitting[1]) if len(fitting) > 1 else capacity
                if partner != room and least + next_least <= room:
                    break
                if partner == length:
                    times = int(counts[length]) // 2
                    fixed.append(([(length, 2)], times))
                else:
                    times = int(min(counts[length], counts[partner]))
                    fixed.append(([(length, 1), (partner, 1)], times))
                counts[length] -= times
                counts[partner] -= times
                changed = True
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> Fills:
    """Best fit of pieces in order of falling length, with equal sequences kept together."""
    open_: dict[int, Fills] = defaultdict(list)  # by room left
    rooms: list[int] = []

    def add(room: int, held: list[tuple[int, int]], times: int) -> None:
        if times:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((held, times))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                held, times = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            else:
                room, held, times = capacity, [], left
            each = min(room // length, left)
            filled = min(times, left // each)
            add(room - each * length, [*held, (length, each)], filled)
            left -= each * filled
            if held:
                add(room, held, times - filled)
    return [fill for fills in open_.values() for fill in fills]


class Places:
    """Where each piece goes, by its length and its number among those of that length."""

    def __init__(self, fills: Fills):
        taken: dict[int, int] = defaultdict(int)
        runs, sequence = [], 0
        for held, times in fills:
            offset = 0
            for length, each in held:
                runs.append((length, taken[length], each, sequence, offset))
                taken[length] += each * times
                offset += length * each
            sequence += times
        self.sequences = sequence
        runs.sort()
        self._length, self._from, self._each, self._sequence, self._offset = np.array(runs, dtype=np.int64).reshape(-1, 5).T
        self._begins = np.searchsorted(self._length, np.arange(self._length.max(initial=0) + 2))

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.empty(len(length), dtype=np.int64)
        for one in np.unique(length).tolist():
            own, (a, b) = length == one, self._begins[one : one + 2]
            run[own] = a + np.searchsorted(self._from[a:b], number[own], side="right") - 1
        past = number - self._from[run]
        return self._sequence[run] + past // self._each[run], self._offset[run] + past % self._each[run] * length


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """One row for each piece of ``docs`` (``doc_id, text``) with its place.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: the piece
    holds the ids of its document from ``start`` on, the last one followed by
    the end mark 0, and lies at ``offset`` in its sequence.  Only documents
    longer than ``capacity`` are cut, and only their first piece may be shorter
    than that.
    """
    cut = settle(pieces(docs, tokenizer_path, capacity))
    by_part = cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbers = by_part.select("length", "part", before.alias("before"))

    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in cut.groupBy("length").count().collect():  # one row for each length
        counts[length] = n
    fixed = fix_dominating(counts, capacity)
    places = Places(fixed + best_fit(counts, capacity))

    def place(batches):
        for batch in portions(batches):
            sequence, offset = places.of(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return (
        cut.join(numbers, ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
        .mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    )
