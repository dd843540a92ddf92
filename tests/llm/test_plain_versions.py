"""Operators against plain Python on random and awkward rows, which are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from vistalog.llm import fingerprints, licenses, line_quality, minhash, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed, n, alphabet):
    draw = random.Random(seed)
    return [None, "", "\n", *("".join(draw.choice(alphabet) for _ in range(draw.choice([1, 9, 60, 400]))) for _ in range(n))]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_edit_distance():
    draw = random.Random(1)
    for _ in range(300):
        a, b = ("".join(draw.choice("abc") for _ in range(draw.randrange(66))) for _ in range(2))
        assert fingerprints.edit_distance(a, b) == _distance(a, b)


def test_all_of_a_text_of_repeated_lines_counts():
    lines = ["the same line again and again\n", "some other words over and over\n", "nothing else to be seen here\n"]
    for first, second, third in (lines, lines[::-1]):
        a, b = fingerprints.fingerprints_of(pa.array([first * 3000 + second * 9000, first * 3000 + third * 9000]))
        assert max(map(len, a.split(":"))) <= fingerprints.MOST_CHUNKS
        assert fingerprints.likeness(a, b) < 0.6


def test_edited_texts(spark):
    texts = _texts(2, 60, "ab é漢😀\n")
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], "doc_id bigint, text string, next_text string, key int")
    found = {r.doc_id: r for r in fingerprints.half_replaced(fingerprints.with_next_text(docs)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        own, after = text or "", texts[k - 1] or ""
        edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
        assert (found[k].n_chars, found[k].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        prints = list(fingerprints.fingerprints_of(pa.array([own, edited, after])))
        assert [found[k].fingerprint, found[k].edited_fingerprint] == prints[:2]
        assert found[k].near_next == fingerprints.likeness(prints[0], prints[2])


def test_quality_counts(spark):
    texts = _texts(3, 80, "ab #| \n\t")
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    found = {r.doc_id: r for r in line_quality.line_quality(docs, None).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_longest_rule_wins(spark):
    draw = random.Random(4)
    hosts, paths = ["org", "a.org", "b.a.org", "com", "xa.org"], ["/", "/e", "/es/", "/es/1", ""]
    rules = [(h, p, draw.choice(["allow", "block"])) for h in hosts for p in paths if draw.random() < 0.5]
    urls = [None, "", "no-scheme", "http://", *(f"http://{draw.choice(['www.', 'B.', ''])}{h}{p}{e}" for h in hosts for p in paths for e in ("", "?q", "1#x"))]
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)] * 2, "page_id bigint, url string, rule string, host string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(urls)
    for row in found:
        rest = (urls[row.page_id] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if host and f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_repeated_files_and_clashing_columns(spark):
    rows = [("a/LICENSE", "Released under the MIT License.", "x"), ("a/x", None, "x"), (None, "Released under the MIT License.", "x")]
    files = spark.createDataFrame(rows * 2, "path string, text string, license string")
    found = sorted(((r.path, r.license, r.directory) for r in licenses.scan_licenses(files, licenses.known_notices(spark)).collect()), key=str)
    assert found == sorted([("a/LICENSE", "MIT", None), ("a/x", "MIT", "a"), (None, None, None)] * 2, key=str)


@pytest.mark.parametrize("kind", ["fingerprints", "quality", "licences", "urls"])
def test_empty_tables(spark, kind):
    docs = spark.createDataFrame([], "doc_id bigint, text string, path string, page_id bigint, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    results = {
        "fingerprints": lambda: fingerprints.half_replaced(fingerprints.with_next_text(docs)),
        "quality": lambda: line_quality.line_quality(docs, None),
        "licences": lambda: licenses.scan_licenses(docs, licenses.known_notices(spark)),
        "urls": lambda: url_filter.judge_urls(docs, rules),
    }
    assert results[kind]().collect() == []


def test_chance_pairs_stay_apart_from_groups(spark):
    # 1-2-3 share two bands each, 1-3 also one alone, 3-4 and 4-5 one band alone, and 6, 7 and 8 one band together.
    met = [(1, 9), (3, 9), (1, 10), (2, 10), (1, 11), (2, 11), (2, 12), (3, 12), (2, 13), (3, 13), (3, 14), (4, 14), (4, 15), (5, 15), (6, 16), (7, 16), (8, 16), (9, 17)]
    bands = spark.createDataFrame(met * 2, "set_id bigint, key bigint")
    groups = {}
    for row in minhash._candidates(bands).collect():
        groups.setdefault(row.component, []).append(row.set_id)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3], [3, 4], [4, 5], [6, 7, 8]]
