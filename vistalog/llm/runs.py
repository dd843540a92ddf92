"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a stretch with a smallest period q (words q apart are equal) that no
neighbouring word extends.  Those that repeat at least ``repeats`` times and
hold ``least`` words or more are reported, and the text is given without their
repetitions.

Runs come from Lyndon words.  Grouping, the first phase of Baier's suffix
sorting, finds at each word the longest Lyndon word that begins there, without
sorting any suffix.  Done for an order of the words and for its reverse, one of
the two holds a root of every run; equal stretches (found by hashes and halving)
extend the root to both sides, and the words themselves confirm the result.

Grouping takes Python steps for each word, so it is done only where a run may
be.  In a run of period q each four words come again at most q words later, and
do so for about three times q places on end.  Stretches without such places hold none.

Defined results: a null text has no words; words are compared exactly; repeated
rows are texts of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.llm.text_arrays import EXACT, RunHashes, joined, mix, portions, slices, text_buffers, words_of

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = "struct<start: bigint, length: bigint, period: bigint>"


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place of ``ranks``.

    Places are grouped by the word found so far, and groups are taken from the
    greatest down; a group is final when its turn comes.  Each of its places then
    lends its word to the nearest place before it that is in a smaller group.
    Those that gained the same words leave for a new group just above their old one.
    """
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    edges = np.flatnonzero(np.diff(ranks[order], prepend=-1, append=-1))
    members = [order[a:b].tolist() for a, b in zip(edges, edges[1:], strict=False)]
    group = np.empty(n, dtype=np.int64)
    group[order] = np.repeat(np.arange(len(members)), np.diff(edges))
    group = group.tolist()
    size = [1] * len(members)  # length of each group's word
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    # Neighbours among the places in smaller groups; the last entry stands for both ends.
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]

    at = len(members) - 1
    while at >= 0:
        gained: dict[tuple[int, int], list[int]] = {}
        before, times = -1, 0
        for i in members[at]:
            if group[i] != at:
                continue
            a, b = left[i], right[i]
            right[a], left[b] = b, a
            if a == before:
                times += 1
                continue
            if before >= 0:
                gained.setdefault((times, group[before]), []).append(before)
            before, times = a, 1
        if before >= 0:
            gained.setdefault((times, group[before]), []).append(before)
        # Of places with the same old word, those that gained more come later in order.
        for times, old in sorted(gained, reverse=True) if len(gained) > 1 else gained:
            new, places = len(members), gained[times, old]
            members.append(places)
            size.append(size[old] + times * size[at])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for i in places:
                group[i] = new
        at = below[at]
    return np.array([size[g] for g in group], dtype=np.int64)


def _extent(hashes: RunHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How far the words from ``a`` on equal those from ``b`` on, or those before them if ``step`` is -1."""
    low, high = np.zeros_like(a), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        if step > 0:
            same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        else:
            same = hashes.of(a - middle, a) == hashes.of(b - middle, b)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def possible_stretches(words: np.ndarray, first: np.ndarray, repeats: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Stretches that may hold a run, with the text they are in.

    ``gram`` words at a place come again at most a period later, at all places of
    a run but the last ones.
    """
    gram = min(4, *(max(least, repeats * q) - q for q in range(1, 5)))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(words)) + gram <= first[1:][owner])
    keys = mix(joined(words, gram)[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    places, distance = at[order[again]], at[order[again + 1]] - at[order[again]]
    by_place = np.argsort(places)
    places, distance = places[by_place], distance[by_place]
    while True:
        begins = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(owner[places], prepend=-1) != 0))
        lengths = np.diff(np.append(begins, len(places)))
        longest = (lengths + gram - 1) // (repeats - 1)  # period that so many places allow
        near = distance <= np.repeat(longest, lengths)
        if near.all():
            break
        places, distance = places[near], distance[near]
    for begin, length, period in zip(places[begins].tolist(), lengths.tolist(), longest.tolist(), strict=True):
        text = int(owner[begin])
        yield text, begin, min(begin + length + period + gram, int(first[text + 1]))


def find_runs(words: np.ndarray, first: np.ndarray, repeats: int, least: int) -> dict[int, list[tuple[int, int, int]]]:
    """``start, length, period`` of the runs of each text that has any, by start and period.

    ``words`` holds a code for each word, ``first`` the index of each text's first word.
    """
    roots, periods, texts = [], [], []
    for text, begin, end in possible_stretches(words, first, repeats, least):
        ranks = np.unique(words[begin:end], return_inverse=True)[1]
        for ordered in (ranks, ranks.max() - ranks):
            lengths = lyndon_lengths(ordered)
            roots.append(np.arange(begin, end))
            periods.append(lengths)
            texts.append(np.full(end - begin, text))
    if not roots:
        return {}
    roots, periods, texts = np.concatenate(roots), np.concatenate(periods), np.concatenate(texts)
    hashes = RunHashes(words)

    # A root of a run is followed by itself.
    last = first[texts + 1]
    kept = roots + 2 * periods <= last
    kept[kept] = hashes.of(roots[kept], (roots + periods)[kept]) == hashes.of((roots + periods)[kept], (roots + 2 * periods)[kept])
    roots, periods, texts, last = roots[kept], periods[kept], texts[kept], last[kept]
    before = _extent(hashes, roots, roots + periods, roots - first[texts], -1)
    kept = before < periods  # the first root of its run
    roots, periods, texts, last, before = roots[kept], periods[kept], texts[kept], last[kept], before[kept]
    ends = roots + periods + _extent(hashes, roots, roots + periods, last - roots - periods, 1)

    found: dict[int, set[tuple[int, int, int]]] = {}
    starts = roots - before
    for text, start, end, period in zip(*(x.tolist() for x in (texts, starts, ends, periods)), strict=True):
        if end - start >= max(least, repeats * period) and (words[start : end - period] == words[start + period : end]).all():
            found.setdefault(text, set()).add((start - int(first[text]), end - start, period))
    return {text: sorted(runs, key=lambda run: (run[0], run[2])) for text, runs in found.items()}


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats: of each run, only the first period stays."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """``doc_id, runs, strongest, collapsed`` for every row of ``doc_id, text``.

    ``runs`` are in order of start and period; ``strongest`` repeats most often
    (the first such run, null without runs); ``collapsed`` is the text's words,
    joined by spaces, without repetitions.  ``repeats`` must be 3 or more.
    """
    if repeats < 3:
        raise ValueError("a run must repeat at least 3 times")

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, offsets = text_buffers(batch["text"])
            runs, collapsed = [], []
            for begin, end in slices(offsets):
                words = words_of(data, offsets[begin : end + 1], codes=EXACT)
                found = find_runs(words.hashes, words.first, repeats, least)
                for text in range(end - begin):
                    said = data[offsets[begin + text] : offsets[begin + text + 1]].tobytes().split()
                    runs.append(found.get(text, []))
                    collapsed.append(b" ".join(without_repeats(said, runs[-1]) if runs[-1] else said))
            strongest = [max(r, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2])) if r else None for r in runs]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([[dict(zip(RUN.names, run, strict=True)) for run in r] for r in runs], pa.list_(RUN)),
                    pa.array([dict(zip(RUN.names, r, strict=True)) if r else None for r in strongest], RUN),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "runs", "strongest", "collapsed"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(find, f"doc_id bigint, runs array<{RUNS}>, strongest {RUNS}, collapsed string")
