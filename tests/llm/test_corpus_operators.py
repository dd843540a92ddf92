"""The training-data operators on small invented rows, against plain versions of what they compute."""

from __future__ import annotations

import itertools
import os
import random
import re
import string
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from vistalog.llm import bpe, fingerprints, html_extract, licenses, line_quality, minhash, packing, token_counts, toxicity, url_filter
from vistalog.llm.pretokens import pretokens_of

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: Texts made up to be awkward: nulls, white space, repeats, other scripts, one long word.
ODD = [None, "", " \n\t", "a", "A a", "it's  the\n\n end ", "naïve 漢字 😀 x", "<|endoftext|> b", "same words here", "same words here", "z" * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Awkward texts with a repeated row, a missing id and columns named like results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD)] + [(8, ODD[8], "x", 1), (None, "no id at all", "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, score int")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "one", "ONE", "two words"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(rng.choice(words) if rng.random() < rng.choice([0, 0.03, 0.08]) else w for w in base))
    sets = []
    for text in texts:
        found = WORD.findall((text or "").translate(LOWER))
        sets.append(set(zip(found, found[1:], strict=False)) if len(found) > 1 else {tuple(found)} if found else set())
    root = list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, words=2).collect()}
    assert found == {i: (len(sets[i]), find(i), find(i) == i) for i in range(len(texts))}


def test_blocks_of_a_large_group_meet(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 4)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i], "other", *base[i + 1 :]])) for i in range(30)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_near_duplicates_of_odd_and_empty_tables(odd_docs, no_docs):
    rows = minhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id in (0, 1, 2, 8, 9)} == {0: 0, 1: 1, 2: 2, 8: 8, 9: 8}
    left = minhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 10]
    assert minhash.near_duplicates(no_docs).count() == 0


def test_pretokens_follow_the_pattern():
    import regex

    rng = random.Random(1)
    parts = ["'", "'s", "'re", " ", "  ", "\n", "a", "ll", "é", "1", "٣", "!", "　", "😀", "don't", "'v", "e"]
    pattern = regex.compile(PATTERN)
    for _ in range(3000):
        texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(2)]
        found = pretokens_of(texts)
        for i, text in enumerate(texts):
            assert [found.string(k) for k in range(found.first[i], found.first[i + 1])] == pattern.findall(text)


def test_encoding_matches_both_libraries_and_decodes(odd_docs, no_docs, vocabulary):
    ranks = bpe.BytePairs.from_ranks(f"{vocabulary}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks.token_bytes)}, special_tokens={})
    for row in bpe.encode_and_decode(odd_docs, f"{vocabulary}/byte_bpe_50k.tiktoken").collect():
        if row.doc_id is not None:
            text = ODD[row.doc_id] or ""
            assert row.ids == library.encode_ordinary(text)
            assert bytes(row.decoded) == text.encode()
    other = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    for row in token_counts.token_counts(odd_docs, f"{vocabulary}/byte_bpe_50k.json").collect():
        if row.doc_id is not None:
            text = ODD[row.doc_id] or ""
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(other.encode(text, add_special_tokens=False)))
    assert bpe.encode_and_decode(no_docs, f"{vocabulary}/byte_bpe_50k.tiktoken").count() == 0


def _fewest(lengths: list[int], capacity: int) -> int:
    """Fewest sequences by trying every place for every piece."""
    best = len(lengths)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= lengths[k]}.values():
            place(k + 1, [*rooms[:i], rooms[i] - lengths[k], *rooms[i + 1 :]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(9)
    for _ in range(150):
        lengths = sorted((rng.randint(1, 12) for _ in range(rng.randint(1, 8))), reverse=True)
        counts = np.bincount(lengths, minlength=13)
        fixed = packing.fix_dominating(counts, 12)
        left = np.repeat(np.arange(13), counts)[::-1].tolist()
        assert sum(times for _, times in fixed) + (_fewest(left, 12) if left else 0) == _fewest(lengths, 12)


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, no_docs, vocabulary):
    path = f"{vocabulary}/byte_bpe_50k.json"
    rows = packing.pack(odd_docs, path, capacity=64).collect()
    tokens = sum(r.n_tokens + 1 for r in token_counts.token_counts(odd_docs, path).collect())
    assert sum(r.length for r in rows) == tokens
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    cut = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 10)
    assert all(length == 64 for piece, _, length in cut if piece) and cut[0][1] == 0
    assert packing.pack(no_docs, path).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/1", "block"), ("b.com", "/", "block")], "host string, path string, verdict string")
    told = {
        "http://a.org/x/12?q": ("a.org", "/x/12", "a.org/x/1", "block"),
        "http://M.A.org/x/2#t": ("m.a.org", "/x/2", "org/", "allow"),
        "http://aa.org": ("aa.org", "", None, "allow"),
        "https://b.com//": ("b.com", "//", "b.com/", "block"),
        "b.com/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(told)), "page_id bigint, url string")
    assert {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()} == dict(enumerate(told.values()))


def test_main_text_of_a_template(spark):
    page = (
        '<html><body><div class="top">Daily News</div><nav><a href="/">Home</a></nav><div><p>Story {0} begins &amp; goes on<br>here.<p>It <b>ends {0}</b>.<p>Follow us!</div>'
        '<div>All rights reserved</div><div id="comments"><p>Reader {0}</p></div><script>"</p>{0}"</script></body></html>'
    )
    rows = [(i, "http://n.example/a", page.format(i)) for i in range(8)]
    rows += [(20, "http://n.example/a", None), (21, None, "<p>Alone"), (22, "http://o.example/", "<!-- x")]
    found = {r.page_id: r.text for r in html_extract.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    # The third paragraph is the same on every page.
    assert found == {**{i: f"Story {i} begins & goes on here.\n\nIt ends {i}." for i in range(8)}, 20: "", 21: "Alone", 22: ""}


#: Made-up layouts; ``{0}`` is what varies between pages, and what follows the arrow is the text.
LAYOUTS = {
    '<div class="social-science"><p>Body {0}</p></div>': "Body {0}",
    '<div class="post-header"><h1>Title {0}</h1></div><p>Body {0}</p>': "Title {0}\n\nBody {0}",
    "<template><div>Card {0}</div></template><button><div>Join {0}</div></button><p>Body {0}</p>": "Body {0}",
    '<a href="/"><div>Menu {0}</div></a><div><p>Body {0}</p></div>': "Body {0}",
    "<article>Teaser {0}</article><div>Body {0}</div>": "Teaser {0}\n\nBody {0}",
    '<div class="site-header">Hi {0}</div><div id="comment-list">No {0}</div><div class="ad">Buy {0}</div><p>Body {0}': "Body {0}",
    '<form>Find {0}<button>Go</form><p><a href="x">Body</a> goes on {0}<div>and on {0}</div>': "Body goes on {0}\n\nand on {0}",
}


def test_layouts_give_their_article(spark):
    wanted, rows = {}, []
    for k, (layout, text) in enumerate(LAYOUTS.items()):
        for i in range(7):
            rows.append((10 * k + i, f"http://h{k}.example/{i}", f"<body><div>All pages say so</div>{layout.format(i)}</body>"))
            wanted[10 * k + i] = text.format(i)
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id bigint, url string, html string, text string")
    assert {r.page_id: r.text for r in html_extract.extract_main_text(pages.repartition(5)).collect()} == wanted
    assert html_extract.extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("sections", [2, 20, 200])
def test_page_length_does_not_change_what_is_template(spark, sections):
    def page(i):
        return "<p>Read our rules</p>" + "".join(f"<h2>Part {i}.{k}</h2><p>Text {i}.{k}</p>" for k in range(sections + i))

    rows = [(i, "http://n.example/", page(i)) for i in range(6)]
    found = html_extract.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    for row in found:
        parts = [text for k in range(sections + row.page_id) for text in (f"Part {row.page_id}.{k}", f"Text {row.page_id}.{k}")]
        assert row.text == "\n\n".join(parts)


def test_trees_align_in_order():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randint(1, 7)
        places, weights = rng.sample(range(20), n), [rng.randint(1, 5) for _ in range(n)]
        kept = html_extract.heaviest_in_order(places, weights)
        rising = [c for r in range(n + 1) for c in itertools.combinations(range(n), r) if [places[k] for k in c] == sorted(places[k] for k in c)]
        assert tuple(kept) in rising
        assert sum(weights[k] for k in kept) == max(sum(weights[k] for k in c) for c in rising)
    wide = "".join(f'<div id="{"".join(chr(97 + int(d)) for d in str(k))}">x</div>' for k in range(3000))
    begun = time.process_time()
    assert html_extract.align(html_extract.parse(wide).shape(), html_extract.parse("<p>y</p>" + wide).shape()).count(-1) == 0
    assert time.process_time() - begun < 1


def test_long_footer_below_short_articles_is_template(spark):
    footer = "All prices include tax and all times are local. " * 20
    page = "<html><body><div><p>Story {0} is short.</p></div><section>" + footer + "</section></body></html>"
    # Page 0 is also there under many other addresses.
    rows = [(i, f"http://n.example/{i}", page.format(max(0, i - 40))) for i in range(50)]
    found = {r.page_id: r.text for r in html_extract.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Story {max(0, i - 40)} is short." for i in range(50)}


def test_licences_are_matched_and_inherited(spark):
    files = {
        "a/LICENSE": "Released under the MIT License.",
        "a/b/c/x.py": "code",
        "a/b/y.py": "# Licensed under the Apache License, Version 2.0.\ncode",
        "z.py": None,
    }
    table = spark.createDataFrame(list(files.items()), "path string, text string")
    found = {r.path: (r.license, r.directory) for r in licenses.scan_licenses(table, licenses.known_notices(spark)).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/c/x.py": ("MIT", "a"), "a/b/y.py": ("Apache-2.0", None), "z.py": (None, None)}


def test_whole_licences_and_wrapped_notices_are_matched(spark):
    text = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    owner = "Copyright (c) 2021 Some Owner and Others\n\n"
    commented = lambda words, mark="# ": "".join(f"{mark}{line}".rstrip() + "\n" for line in words.splitlines())
    gpl = """Frobnicate - turns knobs.
Copyright (C) 2021  Some Owner

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
    told = {f"{name}/LICENSE": (owner + words, name) for name, words in text.items()}
    told |= {
        "gpl3.py": ("#!/bin/python\n" + commented(gpl) + "import os\n" * 50, "GPL-3.0"),
        "gpl2.c": ("/*\n" + gpl.replace("version 3", "version 2") + "*/\nint main() { return 0; }\n" * 9, "GPL-2.0"),
        "lgpl.js": ("/**\n" + commented(gpl.replace("GNU General", "GNU Lesser General"), " * ") + " */\nlet a = 1;\n", "LGPL-3.0"),
        "mit.go": (commented(owner + text["MIT"], "// ") + "package main\n" * 50, "MIT"),
        "bsd.sh": (commented(owner + text["BSD-3-Clause"]) + "ls\n" * 50, "BSD-3-Clause"),
        "none.md": ("Free software is a topic of this long text, and so is the copyright of the books that it lists.\n" * 5, None),
        "BSD-3-Clause/x.py": ("x = 1", "BSD-3-Clause"),
    }
    table = spark.createDataFrame([(path, words) for path, (words, _) in told.items()], "path string, text string")
    found = {r.path: r.license for r in licenses.scan_licenses(table, licenses.known_notices(spark)).collect()}
    assert found == {path: name for path, (_, name) in told.items()}


def test_toxic_sentences_are_found_from_document_labels(spark, odd_docs):
    rng = random.Random(3)
    # Made-up words stand for insults.
    sentence = lambda bad: " ".join([*(rng.choice("the of and to in is on by it was".split()) for _ in range(8)), *(["grumbok"] * bad)])
    rows = [(i, ". ".join(sentence(i % 2 and k == 3) for k in range(6)), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id < 150").select("doc_id", "toxic"))
    for row in toxicity.toxicity(docs, model).collect():
        assert (row.score >= 0.5) == bool(row.doc_id % 2)
        if row.doc_id % 2:
            text = rows[row.doc_id][1].encode()
            assert [b"grumbok" in text[s.start : s.end] for s in row.offending] == [True]
    assert toxicity.keep_clean(odd_docs, model).count() == odd_docs.count()
    assert toxicity.fit_toxicity(odd_docs, docs.limit(0)) is None


def test_long_clean_texts_are_not_toxic(spark):
    # A made-up word stands for an insult.
    rows = [(i, f"it was on the table. so is {'that grumbok' if i % 2 else 'this'}. the end", i % 2) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    long = ["it was on the table. " * 10_000, "it was on the table. " * 10_000 + "so is that grumbok.", None]
    table = spark.createDataFrame(list(enumerate(long)), "doc_id bigint, text string")
    assert {r.doc_id: r.score >= 0.5 for r in toxicity.toxicity(table, model).collect()} == {0: False, 1: True, 2: False}
    assert {r.doc_id for r in toxicity.keep_clean(table, model).collect()} == {0, 2}


def test_rare_insults_are_learned(spark):
    # Made-up words stand for insults; one of them is in 5 of 1000 toxic texts.
    insult = lambda i: ("zlorpy" if i < 10 else "grumbok") if i % 2 else "neighbour"
    rows = [(i, f"it was on the table. so is that {insult(i)}. the end", i % 2) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in toxicity.toxicity(docs, model).collect())


def test_quality_counts_and_verdict(spark, odd_docs):
    good = "the first line has some words in it\nand so has the second one here"
    symbols = "\n".join("so%%% many### signs$$$ in&&& one*** line### now$$$ " + str(k) for k in range(4))
    repeated = " ".join(["one two three four five"] * 4)
    rows = [(i, good.replace("first", f"w{i}") if i % 2 else symbols.replace("many", f"w{i}"), i % 2) for i in range(100)]
    docs = spark.createDataFrame([*rows, (100, repeated, None), (101, "x y\nx y\nz", None)], "doc_id bigint, text string, quality int")
    model = line_quality.fit_lines(docs, docs.filter("doc_id < 60"))
    found = {r.doc_id: r for r in line_quality.line_quality(docs, model).collect()}
    assert all(found[i].kept == bool(i % 2) for i in range(100))
    assert (found[100].n_words, found[100].word_chars, found[100].n_repeat_words, found[100].base_failed) == (20, 76, 20, True)
    assert (found[101].n_dup_lines, found[101].n_symbols, found[2].n_symbols) == (1, 0, 4 * 21)
    assert [r.doc_id for r in line_quality.keep_good(odd_docs, None).collect()] == []
    assert line_quality.line_quality(odd_docs, model).count() == odd_docs.count()


def test_fingerprints_stay_near_after_an_edit():
    rng = random.Random(2)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(800))
    other = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(800))
    a, b, c, empty, again = fingerprints.fingerprints_of(pa.array([text, text[:900] + "!" + text[900:], other, None, text]))
    assert a == again and empty == "0::"
    assert fingerprints.likeness(a, b) > 0.9 > 0.3 > fingerprints.likeness(a, c)
    assert fingerprints.likeness(a, empty) == 0 and fingerprints.likeness(empty, empty) == 1


def test_every_text_meets_the_next(odd_docs):
    rows = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in odd_docs.collect()), key=lambda r: (-r[0], r[1]))
    found = fingerprints.with_next_text(odd_docs).collect()
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.text, r.next_text) for r in found)
    assert got == sorted((*row, following[1]) for row, following in zip(rows, [*rows[1:], rows[0]], strict=True))


def test_frequencies_name_each_pretoken_of_a_text_once():
    found = pretokens_of(["a b a b b", "", " b c"], None)
    keys, where, places = found.distinct()
    text, pretoken, n = token_counts.frequencies(found, places, len(keys))
    counted = {(int(t), found.string(where[p])): int(k) for t, p, k in zip(text, pretoken, n, strict=True)}
    assert counted == {(0, "a"): 1, (0, " b"): 3, (0, " a"): 1, (2, " b"): 1, (2, " c"): 1}
