"""Collocations: phrases whose words stand together far more often than by chance.

Texts are split at punctuation into pieces, and those into words.  A phrase is
two to five neighbouring words of a piece; everything is counted per language.

Every phrase is known by a fingerprint: a polynomial over its words' own
polynomials, taken from running sums, so a text costs a few array operations
whatever the number of phrases.  The shuffle adds up fingerprints, not texts.  A
phrase can only be frequent if its words are, and a longer one only if its pairs
are, so words are counted first, then pairs, then the rest.  What was frequent so
far goes to the tasks as a filter of fixed size (:data:`FILTER_BITS`), which may
let others pass as well; that costs a little work and changes no result.

In the last pass frequent phrases become text and others never.  A phrase is
written by the texts whose own hash begins like its fingerprint, in more bits the more
frequent it is: by a handful of texts, whatever the number that hold it.  What is added
up for each occurrence is not 1 but a weight that follows from the words.  A sum that
the phrase's own weight does not divide shows that two phrases share a
fingerprint.  Those are counted again by their texts, as are phrases that no text wrote.

Defined results: a null text is empty; a null language is ``und``; repeated
rows count again; a table without frequent phrases gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vistalog.llm.text_arrays import WHITE, joined, mix, portions, slices, text_buffers, words_of
from vistalog.operators.components import settle

LONGEST = 5
#: Bits of the filter that tells tasks what was frequent so far (8 MB), and how many each fingerprint sets.
FILTER_BITS, SET_BITS = 1 << 26, 3
BITMAP_BITS = 32768  # of each row that bitmap_construct_agg makes
#: Each occurrence weighs this much and up to as much again.
WEIGHT = 1 << 20
#: A phrase is written by about one in ``2 ** share`` of its texts, at least four on average, as far as this share.
LAST_SHARE, WRITERS = 15, 4
#: Spreads a share over a fingerprint's bytes.
SPREAD = 0x0101010101010101
#: Bytes of text whose phrases are found together.
SLICE_BYTES = 4 << 20
#: Phrases of a task that are summed up before it hands them on.
HELD_PHRASES = 500_000
#: Products may pass 64 bits.
SCORE = "CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(19)) div (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))"

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Phrases:
    """The words of a slice of texts, and which of them may be part of a phrase together."""

    data: np.ndarray
    lengths: np.ndarray  # of each word, in bytes
    hashes: np.ndarray
    places: np.ndarray  # equal for two words of the same piece
    owners: np.ndarray  # the text of each word
    languages: np.ndarray  # a code for each text's language
    texts: np.ndarray  # a hash of each text
    width: int  # bits of a fingerprint

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, width: int) -> Phrases:
        found = words_of(data, offsets, WHITE | BREAKS)
        owners = np.repeat(np.arange(len(languages)), np.diff(found.first))
        places = np.cumsum(BREAKS[found.data])[found.starts] + owners if len(owners) else owners
        edges = offsets - offsets[0]
        texts = mix(found.runs.of(edges[:-1], edges[1:]))
        return cls(found.data, found.ends - found.starts, found.hashes, places, owners, languages, texts, width)

    def within(self, size: int) -> np.ndarray:
        """First words of all phrases of ``size`` words."""
        last = max(len(self.places) - size + 1, 0)
        return np.flatnonzero(self.places[:last] == self.places[size - 1 :][:last])

    def fingerprints(self, size: int) -> np.ndarray:
        """A fingerprint of ``size`` words and their language, for each first word.

        It fills the upper bits, next to the weight that follows it in a row: so the two compress best.
        """
        whole = mix(joined(self.hashes, size) + self.languages[self.owners] * np.uint64(2 * size + 1))
        unused = np.uint64(64 - self.width)
        return whole >> unused << unused

    def weights(self, at: np.ndarray, size: int) -> np.ndarray:
        """A number that follows from ``size`` words and their language, but not from the fingerprint."""
        code = self.languages[self.owners[at]]
        for k in range(size):
            code = code * np.uint64(3) + (self.hashes[at + k] >> np.uint64(7))
        return WEIGHT + (mix(code) % np.uint64(WEIGHT)).astype(np.int64)

    def words(self, chosen: dict[int, np.ndarray]) -> tuple[np.ndarray, list[bytes]]:
        """A number for each word of the chosen phrases, and the lower-case word that each number stands for.

        ``chosen`` holds the first words of phrases by their size.
        """
        used = np.zeros(len(self.lengths), dtype=bool)
        for size, at in chosen.items():
            for k in range(size):
                used[at + k] = True
        letters = _LOWER[self.data[~(WHITE | BREAKS)[self.data]][np.repeat(used, self.lengths)]]
        edges = np.concatenate([[0], np.cumsum(self.lengths[used])]).astype(np.int64)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(letters)]
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, buffers).dictionary_encode()
        ids = np.zeros(len(used), dtype=np.int64)
        ids[used] = found.indices.to_numpy()
        return ids, found.dictionary.to_pylist()


def _shifts() -> list[int]:
    """Where the bits of a fingerprint begin that choose each of its places in the filter."""
    return [38 - 11 * k for k in range(SET_BITS)]


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter."""
    found = np.ones(len(keys), dtype=bool)
    for shift in _shifts():
        at = (keys >> np.uint64(shift)) % np.uint64(len(bits) * 8)
        found &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


def make_filter(keys: DataFrame) -> np.ndarray:
    """A filter of all values of ``key``; its size does not depend on their number."""
    places = [F.pmod(F.shiftrightunsigned("key", shift), F.lit(FILTER_BITS)) for shift in _shifts()]
    maps = (
        keys.select(F.explode(F.array(*places)).alias("at"))
        .groupBy(F.floor(F.col("at") / BITMAP_BITS).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("at") % BITMAP_BITS).alias("bits"))
    )
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, found in maps.collect():
        begin = part * (BITMAP_BITS // 8)
        bits[begin : begin + len(found)] = np.frombuffer(found, dtype=np.uint8)
    return bits


def _firsts(places: np.ndarray, distinct: int) -> np.ndarray:
    """Where each number from 0 to ``distinct`` is first found in ``places``."""
    firsts = np.zeros(distinct, dtype=np.int64)
    firsts[places[::-1]] = np.arange(len(places))[::-1]
    return firsts


def _slices(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[Phrases, np.ndarray]]:
    """Phrases and languages of texts, of about :data:`SLICE_BYTES` at a time."""
    for batch in portions(batches, 20_000):
        data, offsets = text_buffers(batch["text"])
        codes = batch["language"].to_numpy(zero_copy_only=False).view(np.uint64)
        names = np.asarray(batch["lang"].to_pylist(), dtype=object)
        for begin, end in slices(offsets, SLICE_BYTES):
            yield Phrases.of(data, offsets[begin : end + 1], codes[begin:end], width), names[begin:end]


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select(F.col("text").cast("string"), lang.alias("lang"), F.xxhash64(lang).alias("language"))


def frequent_fingerprints(
    texts: DataFrame, width: int, least: int, sizes: Sequence[int], part: int = 0, bits: np.ndarray | None = None
) -> DataFrame:
    """``fingerprint, weight`` of all phrases found ``least`` times or more, and of some others.

    They have one of ``sizes`` words, and all their parts of ``part`` words pass the filter.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, _ in _slices(batches, width):
            frequent = passes(bits, phrases.fingerprints(part)) if part else None
            for size in sizes:
                at = phrases.within(size)
                for k in range(size - part + 1 if part else 0):
                    at = at[frequent[at + k]]
                places, keys = pd.factorize(phrases.fingerprints(size)[at])
                weights = np.bincount(places, phrases.weights(at, size), len(keys))
                columns = [keys.view(np.int64), weights.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["fingerprint", "weight"])

    counted = texts.mapInArrow(count, "fingerprint bigint, weight bigint")
    summed = counted.groupBy("fingerprint").agg(F.sum("weight").alias("weight"))
    return settle(summed.filter(F.col("weight") >= least * WEIGHT))


def _share(weight: Column) -> Column:
    """How many leading bits a text's hash must have in common with a phrase of this summed weight to write it."""
    return F.least(F.greatest(F.floor(F.log2(weight / (2 * WRITERS * WEIGHT))), F.lit(0)), F.lit(LAST_SHARE))


def written_phrases(texts: DataFrame, width: int, least: int, bits: np.ndarray) -> DataFrame:
    """``fingerprint, lang, phrase, amount``: the weight of phrases that a few of their texts write, and all words as ``''``.

    The filter holds the fingerprints and shares of phrases found ``least`` times or more.
    """
    first_share = min(max(least // (2 * WRITERS), 1).bit_length() - 1, LAST_SHARE)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, names in _slices(batches, width):
            codes, langs = pd.factorize(names)
            totals = np.bincount(codes, np.bincount(phrases.owners, minlength=len(names)), len(langs))
            rows = [(0, lang, b"", int(n)) for lang, n in zip(langs, totals, strict=True)]
            chosen, prints = {}, {}
            for size in range(1, LONGEST + 1):
                at, keys = phrases.within(size), phrases.fingerprints(size)
                found = []
                for share in range(first_share, LAST_SHARE + 1):
                    unlike = phrases.texts[phrases.owners[at]] ^ keys[at]
                    at = at[unlike >> np.uint64(63 - share) < 2]
                    found.append(at[passes(bits, keys[at] ^ np.uint64(share * SPREAD))])
                chosen[size] = np.concatenate(found)
                prints[size] = keys[chosen[size]]
            ids, known = phrases.words(chosen)
            for size, at in chosen.items():
                spoken = codes[phrases.owners[at]]
                firsts = _by_text([spoken, *[ids[at + k] for k in range(size)]], prints[size])[0]
                at, keys = at[firsts], prints[size][firsts]
                said = [b" ".join([known[i] for i in ids[a : a + size]]) for a in at.tolist()]
                lang = langs[codes[phrases.owners[at]]]
                rows += zip(keys.view(np.int64).tolist(), lang, said, phrases.weights(at, size).tolist(), strict=True)
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.string(), pa.binary(), pa.int64()]
            found = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            found[2] = found[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays(found, ["fingerprint", "lang", "phrase", "amount"])

    return texts.mapInArrow(write, "fingerprint bigint, lang string, phrase string, amount bigint")


def _by_text(columns: list[np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For occurrences with ``keys`` as fingerprints: one of each distinct phrase, and how often it occurs.

    ``columns`` say what an occurrence really is: its words and language.
    """
    places, distinct = pd.factorize(keys)
    pointers = _firsts(places, len(distinct))
    same = np.ones(len(keys), dtype=bool)
    for column in columns:
        same &= column == column[pointers[places]]
    counts = np.bincount(places[same], minlength=len(distinct))
    if same.all():
        return pointers, counts
    others = np.flatnonzero(~same)
    _, first, n = np.unique(np.stack([c[others] for c in columns]), axis=1, return_index=True, return_counts=True)
    return np.concatenate([pointers, others[first]]), np.concatenate([counts, n])


def counted_by_text(texts: DataFrame, width: int, bits: np.ndarray) -> DataFrame:
    """``lang, phrase, n`` of all phrases whose fingerprint passes the filter, each counted by its own text."""

    def rows(counts: Counter) -> pa.RecordBatch:
        langs, phrases = zip(*counts, strict=True) if counts else ([], [])
        columns = [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["lang", "phrase", "n"])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for phrases, names in _slices(batches, width):
            codes, langs = pd.factorize(names)
            chosen, prints = {}, {}
            for size in range(1, LONGEST + 1):
                at, keys = phrases.within(size), phrases.fingerprints(size)
                chosen[size] = at[passes(bits, keys[at])]
                prints[size] = keys[chosen[size]]
            ids, known = phrases.words(chosen)
            for size, at in chosen.items():
                spoken = codes[phrases.owners[at]]
                firsts, counts = _by_text([spoken, *[ids[at + k] for k in range(size)]], prints[size])
                words = np.stack([ids[at[firsts] + k] for k in range(size)], axis=1).tolist()
                for lang, said, n in zip(langs[spoken[firsts]], words, counts.tolist(), strict=True):
                    held[lang, b" ".join([known[i] for i in said])] += n
            if len(held) > HELD_PHRASES:
                yield rows(held)
                held = Counter()
        yield rows(held)

    written = texts.mapInArrow(write, "lang string, phrase string, n bigint")
    return written.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int, width: int = 48) -> DataFrame:
    """``lang, phrase, n`` of all words and phrases found ``least`` times or more, and ``''`` with all words."""
    texts, key = _texts(docs), F.col("fingerprint").alias("key")
    words = frequent_fingerprints(texts, width, least, [1])
    pairs = frequent_fingerprints(texts, width, least, [2], 1, make_filter(words.select(key)))
    longer = frequent_fingerprints(texts, width, least, range(3, LONGEST + 1), 2, make_filter(pairs.select(key)))
    counts = words.unionByName(pairs).unionByName(longer)
    shares = counts.select(F.col("fingerprint").bitwiseXOR(_share(F.col("weight")) * F.lit(SPREAD)).alias("key"))

    written = settle(written_phrases(texts, width, least, make_filter(shares)))
    totals = written.filter("phrase = ''").groupBy("lang", "phrase").agg(F.sum("amount").alias("n"))
    texts_of = F.count(F.lit(1)).over(Window.partitionBy("fingerprint"))
    phrases = written.filter("phrase <> ''").distinct().join(counts, "fingerprint").withColumn("texts", texts_of)
    alone = phrases.filter("texts = 1 AND weight % amount = 0")
    alone = settle(alone.selectExpr("fingerprint", "lang", "phrase", "weight div amount AS n"))
    found = totals.unionByName(alone.drop("fingerprint"))
    others = settle(counts.join(alone, "fingerprint", "left_anti").select(key))
    if not others.isEmpty():
        found = found.unionByName(counted_by_text(texts, width, make_filter(others))).distinct()
    return found.filter((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, width: int = 48) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` occurrences among ``n`` words are compared with what the parts of the
    phrase, found ``l`` and ``r`` times, would give by chance: the score is
    1000 times that ratio for the cut that gives the least.  Phrases inside a
    longer one that is found just as often are left out.  ``width`` is the size of
    a fingerprint in bits; the result is the same for any.
    """
    counts = settle(frequent_phrases(docs, least, width))
    words = F.split("phrase", " ")
    phrases = counts.filter("phrase <> ''").withColumn("size", F.size(words)).filter("size > 1")

    # A longer phrase just as frequent holds one of one word more that is, too.
    inner = F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")
    covered = phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").distinct()
    whole = phrases.join(covered, ["lang", "phrase", "n"], "left_anti").withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = whole.selectExpr("*", "explode(sequence(1, size - 1)) AS cut").selectExpr(
        "*", "substring_index(phrase, ' ', cut) AS first", "substring_index(phrase, ' ', cut - size) AS rest"
    )
    scored = (
        cuts.join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .join(part("phrase", "n").filter("phrase = ''").drop("phrase"), "lang")
        .withColumn("score", F.expr(SCORE))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
        .select("lang", "phrase", "best.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .filter(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
