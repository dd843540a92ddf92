"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from vistalog.llm import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id bigint, text string, lang string, phrase string, n int"


def by_hand(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {key: n for key, n in counts.items() if n >= least}
    results = []
    for lang, n in totals.items():
        found = []
        for (spoken, phrase), a in frequent.items():
            size = len(phrase)
            if spoken != lang or size == 1:
                continue
            longer = (
                other
                for (also, other), b in frequent.items()
                if also == lang and len(other) > size and b >= a
                and any(other[i : i + size] == phrase for i in range(len(other) - size + 1))
            )
            if any(longer):
                continue
            cuts = []
            for k in range(1, size):
                left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            results.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(results)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, repeated words, odd separators, nulls and repeated rows."""
    rng = random.Random(3)
    words = ["the", "of", "Über", "ça", "x", "a", "漢字", "New", "york", "end"]
    sets = ["New York city hall", "ha ha ha ha ha ha", "state\tof  the art"]
    rows = [(1, None, "en", "p", 1), (2, "", None, "p", 1), (3, "..!\n", "en", "p", 1), (4, "one", None, "p", 1)]
    for i in range(200):
        said = [rng.choice(sets) if rng.random() < 0.1 else rng.choice(words) for _ in range(rng.randint(1, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", ". ", ",", "\n", "\t"]) for w in said)
        rows.append((5 + i, text, rng.choice(["en", "en", None, "fr"]), "p", 1))
    return rows + rows[50:60]


@pytest.mark.parametrize("width", [64, 48, 9])  # with few bits, most phrases share a fingerprint
def test_phrases_match_a_plain_count(spark, rows, width):
    found = collocations.collocations(spark.createDataFrame(rows, DOCS).repartition(3), least=12, top=40, width=width)
    expected = by_hand(rows, 12, 40)
    assert len(expected) > 60
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_phrases_with_one_fingerprint_are_told_apart():
    said = np.array([0, 0, 1, 0, 2, 1, 0, 2, 2])
    keys = np.array([7, 7, 7, 7, 7, 7, 7, 9, 9], dtype=np.uint64)
    firsts, counts = collocations._by_text([said, said % 2], keys)
    assert sorted(zip(keys[firsts], said[firsts], counts, strict=True)) == [(7, 0, 4), (7, 1, 2), (7, 2, 1), (9, 2, 2)]


def test_only_fingerprints_and_weights_are_shuffled(spark, rows):
    texts = collocations._texts(spark.createDataFrame(rows, DOCS))
    assert collocations.frequent_fingerprints(texts, 48, 12, [1]).columns == ["fingerprint", "weight"]


def test_phrases_that_only_copies_hold(spark):
    """Copies of a text have one hash, so they write all of a phrase's rows or none."""
    rows = [(i, "".join(f"made{k} up{k} words{k} " for k in range(40)), "en", "p", 1) for i in range(200)]
    found = collocations.collocations(spark.createDataFrame(rows, DOCS), least=150, top=500)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, 150, 500)


def test_scores_past_64_bits(spark):
    big = spark.range(1).selectExpr("4000000000000L AS a", "90000000000000L AS n", "5000000000000L AS l", "7000000000000L AS r")
    assert big.selectExpr(collocations.SCORE).first()[0] == 1000 * 4000000000000 * 90000000000000 // 35000000000000000000000000


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []
