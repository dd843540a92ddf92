"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct word shingles (lower-cased A-Z, words
between white space; a shorter text counts as one shingle).  Documents whose
sets have a Jaccard similarity of at least the threshold are linked, and each
document gets the smallest ``doc_id`` it reaches over links.

1. **Sketch.**  The shingle hashes fall into 512 buckets.  Each bucket keeps
   the leading-zero count and ten mantissa bits of its smallest hash, 16 bits
   in all; an empty bucket borrows from a fixed, random order of the others.
   Two sketches agree in a bucket with the probability of the similarity.
2. **Bands.**  64 bands of 8 registers are hashed.  Texts that share a band
   are candidates: at a similarity of 0.8 a pair is missed once in 130,000
   times, and at 0.2 one pair in 6,000 comes up.  A bucket of any size costs
   one edge per member, to its smallest member.  Pairs that met only once are
   compared on their own, so that chance doesn't chain texts into large groups.
3. **Estimate, then confirm.**  Within each group of candidates the share of
   equal registers, less what would agree by chance, sorts the pairs and
   drops hopeless ones.  The others are confirmed on the full shingle sets,
   unless they are connected already.  Large groups are cut into blocks, and
   every pair of blocks is one task's work, so no pair goes unseen and no task
   holds more than two blocks.
4. **Components** of the confirmed links.

Equal sets count as one from the second step on, so copies, however many,
never meet each other.  They are told apart by a 64-bit hash.

Defined results: a null, empty or all-white text has no shingles and is
linked with nothing.  A row without a ``doc_id`` counts as a copy of no other
and is kept.  Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.llm.text_arrays import joined, mix, portions, slices, text_buffers, words_of
from vistalog.operators.components import connected_components, settle

BUCKETS = 512
MANTISSA_BITS = 10
BAND_REGISTERS = 8
#: A block holds about so many documents, or so many shingles, at most.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000

_EDGES = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(55)
_random = np.random.default_rng(77)
#: For each bucket, the order in which it borrows from the others.
_BORROW = np.argsort(_random.random((BUCKETS, BUCKETS)), axis=1).astype(np.int16)
_BAND_FACTORS = _random.integers(1, 2**63, (BUCKETS // BAND_REGISTERS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURES = "doc_id bigint, n_shingles bigint, set_id bigint, bands array<bigint>"


def shingle_sets(column: pa.Array | pa.ChunkedArray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_buffers(column)
    for at, end in slices(offsets):
        found = words_of(data, offsets[at : end + 1])
        hashes, first = found.hashes, found.first
        runs = joined(hashes, words)
        for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if 0 < j - i < words:
                whole = hashes[i : i + 1].copy()
                for k in range(i + 1, j):
                    whole = mix(whole) + hashes[k]
                yield mix(whole + np.uint64(j - i))
            else:
                yield np.unique(runs[i : max(i, j - words + 1)])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash sketch of a sorted, non-empty set of hashes."""
    first = np.searchsorted(shingles, _EDGES)
    full = np.diff(first, append=len(shingles)) > 0
    smallest = (shingles[first[full]] << np.uint64(9)) | np.uint64(256)
    as_float = smallest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    zeros = np.uint64(1023 + 63) - (as_float >> np.uint64(MANTISSA_BITS))
    out = np.zeros(BUCKETS, dtype=np.uint16)
    out[full] = (zeros << np.uint64(MANTISSA_BITS)) | (as_float & np.uint64((1 << MANTISSA_BITS) - 1))
    empty, turn = np.flatnonzero(~full), 0
    while len(empty):
        lender = _BORROW[empty, turn]
        lends = full[lender]
        out[empty[lends]] = out[lender[lends]]
        empty, turn = empty[~lends], turn + 1
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch; equal registers of two bands give different keys."""
    halves = sketch.view(np.uint64).reshape(-1, 2)
    return mix(mix(halves[:, 0] * _BAND_FACTORS[:, 0]) + halves[:, 1] * _BAND_FACTORS[:, 1]).view(np.int64)


def similarity(equal: np.ndarray, a: int, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers of sets of ``a`` and ``b`` shingles.

    Two unrelated minima agree when they fall into the same register cell.
    With exponential minima that chance has a closed form for each count of
    leading zeros; it is taken off the share.
    """
    zeros = np.arange(55)
    high = np.exp2(-zeros.astype(float))
    x, y = max(1.0, a / BUCKETS), np.maximum(1.0, b / BUCKETS)[:, None]
    inside = np.exp(-(x + y) * high / 2) - np.exp(-(x + y) * high)
    chance = (high / 2 / (1 << MANTISSA_BITS) * x * y / (x + y) * inside).sum(axis=1)
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """:data:`SIGNATURES` for each row with ``doc_id, text``; bands are null for a text without words."""

    def sign(batches):
        for batch in portions(batches):
            sizes, ids, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                ids.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63))
                bands.append(band_keys(registers(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_id", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURES)


def _confirmed(sets: list[np.ndarray], ids: np.ndarray, side: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which the threshold connects; with ``side``, only between its two values."""
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    sketches = np.array([registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    least, links = percent / 100, []
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        fits = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
        others = others[fits if side is None else fits & (side[others] != side[i])]
        if not len(others):
            continue
        near = similarity((sketches[others] == sketches[i]).mean(axis=1), sizes[i], sizes[others])
        # Five standard deviations of the estimate; borrowed registers add nothing to it.
        slack = 5 * np.sqrt(least * (1 - least) / np.minimum(BUCKETS, np.minimum(sizes[i], sizes[others])) * 2)
        order = np.argsort(-near, kind="stable")
        for j in others[order[(near + slack >= least)[order]]].tolist():
            if (a := find(i)) != (b := find(j)):
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    root[a] = b
                    links.append((int(ids[i]), int(ids[j])))
    return links


def _candidates(bands: DataFrame) -> DataFrame:
    """``component, set_id``: groups of sets to compare, from the ``key`` of each band of each ``set_id``.

    Two sets that meet in one band only, and alone there, mostly do so by
    chance.  The larger the corpus, the more such pairs there are, and they would
    chain unlike texts into ever larger groups; each is a group of its own.
    """
    # A set has a bit in each of two masks, and more than two bits mean more than two sets.  Three are taken for
    # two once in 1,000 times; a link is missed only if its sets also share no other band, once in 10 million.
    masks = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(set_id, {k}) & 63 AS int))")) for k in (0, 32)]
    shared = (
        bands.groupBy("key")
        .agg(F.min("set_id").alias("a"), F.max("set_id").alias("z"), (F.greatest(*map(F.bit_count, masks)) > 2).alias("crowd"))
        .filter("a < z")
    )
    edges = settle(
        bands.join(shared, "key")
        .filter("set_id <> a")
        .groupBy("a", F.col("set_id").alias("b"))
        .agg((F.max("crowd") | (F.min("key") < F.max("key"))).alias("firm"))
    )
    groups = connected_components(edges.filter("firm")).select("component", F.col("node").alias("set_id"))
    # Pairs within a group are compared there.
    sides = [groups.select(F.col("set_id").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"]
    apart = edges.filter("NOT firm").join(sides[0], "a", "left").join(sides[1], "b", "left").filter("NOT coalesce(of_a = of_b, false)")
    pairs = apart.select(F.xxhash64("a", "b").alias("component"), F.explode(F.array("a", "b")).alias("set_id"))
    return groups.unionByName(pairs)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``percent`` is the least similarity of a link, in hundredths.
    """
    signed = settle(signatures(docs, words))
    with_words = signed.filter("n_shingles > 0 and doc_id is not null")

    candidates = _candidates(with_words.select("set_id", F.explode("bands").alias("key")))

    # One document stands for each set; its text is read again for the full set.
    members = (
        with_words.join(candidates, "set_id")
        .groupBy("component", "set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    )
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_DOCUMENTS, F.col("shingles") / BLOCK_SHINGLES))
    members = members.join(sizes.select("component", blocks.alias("blocks")), "component").select(
        "component", "set_id", "doc_id", "blocks", F.expr("pmod(xxhash64(set_id), blocks)").alias("block")
    )
    texts = (
        docs.select("doc_id", "text")
        .join(members, "doc_id")
        .select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("component", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "block", "set_id", "text")
    )

    def confirm(group: pa.Table) -> pa.Table:
        ids, block = group.column("set_id").to_numpy(), group.column("block").to_numpy()
        sets, seen = [], []
        for k, shingles in enumerate(shingle_sets(group.column("text"), words)):
            # A repeated doc_id may bring another text, or the same one twice.
            if xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) == ids[k]:
                sets.append(shingles)
                seen.append(k)
        _, once = np.unique(ids[seen], return_index=True)
        two = group.column("lo")[0].as_py() != group.column("hi")[0].as_py()
        kept = np.array(seen, dtype=int)[once]
        links = _confirmed([sets[k] for k in once], ids[kept], block[kept] if two else None, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = texts.groupBy("component", "lo", "hi").applyInArrow(confirm, "a bigint, b bigint")
    linked = connected_components(links)

    rows = signed.select("doc_id", "n_shingles", "set_id").join(linked, F.col("set_id") == F.col("node"), "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    compared = F.col("n_shingles") > 0
    smallest = rows.filter(compared).groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(compared & F.col("doc_id").isNotNull(), F.col("smallest")).otherwise(F.col("doc_id"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near duplicates, with all their columns; repeated rows once."""
    kept = near_duplicates(docs, words, percent).filter("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.filter("doc_id is null"))
