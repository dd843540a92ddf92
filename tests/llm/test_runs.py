"""Periodic runs against a comparison of every word with every later one."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from vistalog.llm import corpus_jobs, runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_hand(words: list, repeats: int, least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                run = words[start : i + period]
                smaller = any(run[:-q] == run[q:] for q in range(1, period))
                if len(run) >= max(least, repeats * period) and not smaller:
                    found.append((start, len(run), period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng: random.Random) -> list[int]:
    words = []
    for _ in range(rng.randint(0, 5)):
        root = [rng.randint(0, rng.choice([1, 2, 9])) for _ in range(rng.randint(1, 6))]
        words += (root * rng.randint(1, 7))[: rng.randint(1, 40)]
    return words


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(300):
        word = [rng.randint(0, rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 20))]
        longest = [
            max(n for n in range(1, len(word) - i + 1) if all(word[i : i + n] < word[k : i + n] for k in range(i + 1, i + n)))
            for i in range(len(word))
        ]
        assert runs.lyndon_lengths(np.unique(word, return_inverse=True)[1]).tolist() == longest


@pytest.mark.parametrize(("repeats", "least"), [(4, 6), (3, 1), (5, 12)])
def test_runs_match_a_full_comparison(repeats, least):
    rng, codes = random.Random(2), np.random.default_rng(2).integers(1, 2**63, 10, dtype=np.uint64)
    for _ in range(500):
        texts = [made_up_words(rng) for _ in range(3)]
        first = np.cumsum([0, *map(len, texts)])
        found = runs.find_runs(codes[np.array(sum(texts, []), dtype=int)], first, repeats, least)
        assert [found.get(i, []) for i in range(3)] == [runs_by_hand(words, repeats, least) for words in texts]


def test_digests_of_whole_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a A " * 9, "na  " * 7, "ha " * 5000 + "end", "ho\x0bho\x0cho\tho ho\r\nho"]
    texts += [" ".join("w漢" * 2 + str(w) for w in made_up_words(rng)) for _ in range(60)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(6, texts[6], "x"), (None, "b " * 8, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    results = corpus_jobs.repetition_digests(docs).collect()
    assert len(results) == len(rows)
    text_of = dict((i, text) for i, text, _ in rows)
    for row in results:
        words = WORD.findall(text_of[row.doc_id] or "")
        found = [run for run in runs_by_hand(words, 4, 6)] if len(words) < 5000 else [(0, 5000, 1)]
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(found), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if found else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in found).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_no_texts_and_too_few_repeats(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert runs.periodic_runs(docs).collect() == []
    with pytest.raises(ValueError, match="at least 3"):
        runs.periodic_runs(docs, repeats=2)
