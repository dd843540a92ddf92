"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes decides where a text is cut, so an edit moves
only the cuts near it.  Each chunk gives one character of a signature.  The
block size is a power of two that leaves 32 to 64 chunks; the fingerprint also
has the signature for twice that size, so texts of somewhat different length
remain comparable.  Where no size leaves that few, as in a text of repeated
lines, neighbouring chunks share a character, equally many all through the text.

Two fingerprints are compared by the edit distance of their signatures at equal
block sizes.  Signatures that share no run of seven characters (or the whole of
a shorter one) count as unrelated.

Defined results: a null or empty text has the fingerprint ``0::``, which is
like itself and like nothing else.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.llm.text_arrays import EXACT, RunHashes, portions, slices, text_buffers

WINDOW_BYTES = 7
MOST_CHUNKS = 64
SHARED_RUN = 7
#: Texts that one task reads in order, about.
RANGE_BYTES = 128 << 20
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def fingerprints_of(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """``level:signature:signature`` of each text, for blocks of 2^level and twice as many bytes."""
    data, offsets = text_buffers(column)
    for at, end in slices(offsets):
        begin = offsets[at]
        edges = (offsets[at : end + 1] - begin).tolist()
        part = data[begin : offsets[end]]
        hashes = RunHashes(EXACT[part])
        # What rolls through the window at each byte; 0 before the first whole one.
        rolling = np.zeros(len(part), dtype=np.uint32)
        rolling[WINDOW_BYTES - 1 :] = hashes.windows(WINDOW_BYTES) if len(part) >= WINDOW_BYTES else 0
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                yield "0::"
                continue
            # Windows that begin in the text before say nothing about this one.
            rolling[a : min(b, a + WINDOW_BYTES - 1)] = 0
            yield _fingerprint(hashes, rolling[a:b], a)


def _fingerprint(hashes: RunHashes, rolling: np.ndarray, begin: int) -> str:
    level = max(0, int(np.ceil(np.log2(len(rolling) / MOST_CHUNKS))))
    least = max(0, level - 2)
    cuts = np.flatnonzero(rolling & np.uint32((1 << least) - 1) == 0) + 1

    def chosen(k: int) -> np.ndarray:
        """Ends of chunks of about 2^k bytes; the last chunk takes what is left of the text."""
        at = cuts if k >= least else np.arange(1, len(rolling) + 1)
        at = at[rolling[at - 1] & np.uint32((1 << k) - 1) == 0]
        return np.append(at[at < len(rolling)], len(rolling))

    while len(chosen(level)) > MOST_CHUNKS:
        level += 1
    while level > 0 and len(chosen(level)) < MOST_CHUNKS // 2:
        level -= 1
    signatures = []
    for k in (level, level + 1):
        ends = chosen(k)
        # Too many chunks, as in a text of repeated lines: as many neighbours share each character.
        together = -(-len(ends) // MOST_CHUNKS)
        ends = np.append(ends[together - 1 : -1 : together], len(rolling))
        starts = np.concatenate([[0], ends[:-1]])
        chunks = hashes.of(starts + begin, ends + begin) & np.uint64(63)
        signatures.append(ALPHABET[chunks.astype(np.int64)].tobytes().decode())
    return f"{level}:{signatures[0]}:{signatures[1]}"


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two strings, a bit for each character of ``a``."""
    if not a:
        return len(b)
    places: dict[str, int] = {}
    for i, character in enumerate(a):
        places[character] = places.get(character, 0) | 1 << i
    full, top, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = full, 0
    for character in b:
        equal = places.get(character, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        higher, lower = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(higher & top) - bool(lower & top)
        higher = higher << 1 | 1
        up, down = (lower << 1 | ~(diagonal | higher)) & full, higher & diagonal & full
    return distance


def likeness(a: str, b: str) -> float:
    """0 for unrelated to 1 for equal fingerprints."""
    if a == b:
        return 1.0
    (i, *first), (j, *second) = a.split(":"), b.split(":")
    first, second = {int(i) + k: s for k, s in enumerate(first)}, {int(j) + k: s for k, s in enumerate(second)}
    best = 0.0
    for level in first.keys() & second.keys():
        x, y = sorted((first[level], second[level]), key=len)
        run = min(SHARED_RUN, len(x))
        if run and any(x[k : k + run] in y for k in range(len(x) - run + 1)):
            best = max(best, 1 - edit_distance(x, y) / len(y))
    return best


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for each row of ``docs`` (``doc_id, text``)."""

    def run(batches):
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(list(fingerprints_of(batch.column("text"))), pa.string())],
                names=["doc_id", "fingerprint"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint string")


def compared(texts: pa.Array, edited: pa.Array, following: pa.Array) -> list[tuple[str, str, float, float]]:
    """For each text its fingerprint, that of its edited form, and its likeness to that one and to the following text."""
    own, changed = list(fingerprints_of(texts)), list(fingerprints_of(edited))
    # Most texts are followed by the next one in hand.
    apart = pc.not_equal(following.slice(0, max(0, len(texts) - 1)), texts.slice(1)).to_pylist() + [True] * min(1, len(texts))
    others = fingerprints_of(following.filter(pa.array(apart, pa.bool_())))
    after = [next(others) if lone else own[k + 1] for k, lone in enumerate(apart)]
    return [(a, b, likeness(a, b), likeness(a, c)) for a, b, c in zip(own, changed, after, strict=True)]


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text`` for each row: the text that follows in order of falling ``doc_id``.

    The last row is followed by the first.  A row without ``doc_id`` comes last,
    and rows of one ``doc_id`` are in order of their texts; null texts are empty.

    The ids are cut into ranges at ids picked by hash; a range is the work of
    one task, which reads its rows in order.  The row that heads a range is also
    sent to the range before, which ends with it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    told = rows.agg(F.count(F.lit(1)), F.max("key"), F.sum(F.octet_length("text"))).first()
    # As many tasks as the session gives a shuffle, and more where the texts need them.
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), (told[2] or 0) // RANGE_BYTES)
    every = max(1, told[0] // (8 * ranges))
    # About eight ids for each range, so that the ranges come out even.
    picked = sorted({k for k, in rows.filter(F.expr(f"pmod(xxhash64(key), {every}) = 0")).select("key").distinct().collect()}, reverse=True)
    heads = np.array(sorted({told[1] or 0, *picked[7::8]}), dtype=np.int64)
    last = len(heads) - 1

    def deal(batches):
        """Range of each row, counted from the smallest ids; a second row for the range that a head ends."""
        for batch in portions(batches):
            key = batch.column("key").to_numpy()
            place = np.searchsorted(heads, key)
            ends = np.flatnonzero(heads[place] == key)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([place, (place[ends] + 1) % (last + 1)]), pa.int32()),
                    pa.array(np.repeat([False, True], [len(key), len(ends)])),
                    pa.concat_arrays([batch.column("key"), batch.column("key").take(pa.array(ends))]),
                    pa.concat_arrays([batch.column("text"), batch.column("text").take(pa.array(ends))]),
                ],
                names=["range", "ends", "key", "text"],
            )

    def follow(batches):
        held = None
        for batch in portions(batches):
            out = []
            for ends, key, text in zip(*(batch.column(c).to_pylist() for c in ("ends", "key", "text")), strict=True):
                if held:
                    out.append((*held, text))
                held = None if ends else (key, text)
            keys, texts, following = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([k if k != -(1 << 63) else None for k in keys], pa.int64()), pa.array(texts, pa.string()), pa.array(following, pa.string())],
                names=["doc_id", "text", "next_text"],
            )

    return (
        rows.mapInArrow(deal, "range int, ends boolean, key bigint, text string")
        .repartitionById(len(heads), "range")
        .sortWithinPartitions("range", "ends", F.desc("key"), "text")
        .mapInArrow(follow, "doc_id bigint, text string, next_text string")
    )


def half_replaced(pairs: DataFrame) -> DataFrame:
    """What fingerprints say when half of a text goes, for each row of ``pairs`` (``doc_id, text, next_text``).

    The edited text has its last ``n_chars // 2`` characters replaced by as
    many of the next text's first ones, or all of them if it has fewer.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """

    def run(batches):
        for batch in portions(batches):
            texts, following = (batch.column(c).to_pylist() for c in ("text", "next_text"))
            edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following, strict=True)]
            found = compared(batch.column("text"), pa.array(edited, pa.string()), batch.column("next_text"))
            own, changed, near_edited, near_next = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array(own, pa.string()),
                    pa.array(changed, pa.string()),
                    pa.array(near_edited, pa.float64()),
                    pa.array(near_next, pa.float64()),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return pairs.mapInArrow(
        run,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
