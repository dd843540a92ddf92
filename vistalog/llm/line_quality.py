"""Quality rules: counts over each text, and lines marked as content or boilerplate.

A linear-chain conditional random field labels the lines of a text.  Each line
votes by what it looks like (symbols, capitals, repeated words and lines, bars
between menu entries, its length), neighbouring lines pull towards the same
label, and Viterbi decoding finds the best labelling of the whole text.  A text
is kept if at least half of its words lie in content lines, and if it passes
the base rules: at least ten words, at most a fifth of them in repeated runs.

The model is fitted on texts labelled good or bad as a whole.  Lines of good
texts are content.  Lines of bad texts start as boilerplate, and after each
fit those that look like content are labelled so for the next one.

Defined results: a null, empty or all-white text has no words and fails.
Without labelled texts of both kinds only the base rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.llm.text_arrays import EXACT, joined, portions, slices, text_buffers, words_of

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Labelled texts of each kind that the model is fitted on at most.
SAMPLE_TEXTS = 1500
#: Longer texts are fitted in stretches of so many lines.
STRETCH_LINES = 32
FITS, STEPS, STEP_SIZE, PENALTY = 3, 120, 0.1, 1e-4
#: Neighbouring lines pull each other by at most so much, so that clear lines keep their own label.
MOST_STAY = 2.0

QUALITY = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_share double, base_failed boolean, kept boolean"
)
FEATURES = 9


def _marks(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOL, _CAPITAL, _BAR = _marks(SYMBOLS), _marks(bytes(range(65, 91))), _marks(b"|<>{}=;")
_SHOUT, _STARTS_CHARACTER = _marks(b"!?"), np.arange(256) & 0xC0 != 0x80
_LETTER = _marks(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def _per(counted: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many are true between each two edges."""
    sums = np.zeros(len(counted) + 1, dtype=np.int64)
    np.cumsum(counted, out=sums[1:])
    return np.diff(sums[edges])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True for keys found at least twice."""
    places, _ = pd.factorize(keys)
    return np.bincount(places)[places] > 1 if len(keys) else np.zeros(0, dtype=bool)


@dataclass
class Measures:
    """Counts of each text, and the lines that hold words: their features, words and first places."""

    counts: np.ndarray  # n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of each text
    features: np.ndarray
    words: np.ndarray
    first: np.ndarray  # index of each text's first line; one more entry than texts


def measure(data: np.ndarray, offsets: np.ndarray) -> Measures:
    found = words_of(data, offsets, codes=EXACT)
    data, edges, hashes, first = found.data, offsets - offsets[0], found.hashes, found.first
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(first))

    # Words in windows found twice or more in their text.
    runs = joined(hashes, WINDOW_WORDS)
    whole = np.flatnonzero(np.arange(len(hashes)) + WINDOW_WORDS <= first[1:][owner])
    twice = whole[_repeated(runs[whole] + owner[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]
    change = np.zeros(len(hashes) + WINDOW_WORDS + 1, dtype=np.int32)
    change[twice] += 1
    change[twice + WINDOW_WORDS] -= 1
    covered = np.cumsum(change)[: len(hashes)] > 0

    # Lines that hold a word; a line break parts them, as does the end of a text.
    breaks = np.union1d(edges, np.flatnonzero(data == 0x0A) + 1) if len(data) else np.zeros(1, dtype=np.int64)
    word_line = np.searchsorted(breaks, found.starts, side="right") - 1
    lines = np.unique(word_line)
    begins, ends = breaks[lines], breaks[np.minimum(lines + 1, len(breaks) - 1)]
    ends = ends - ((ends > begins) & (data[np.maximum(ends, 1) - 1] == 0x0A)) if len(data) else ends
    line_first = np.searchsorted(begins, edges[:-1])
    line_first = np.append(line_first, len(lines))
    line_owner = np.repeat(np.arange(texts), np.diff(line_first))
    keys = found.runs.of(begins, ends) + line_owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    places, distinct = pd.factorize(keys)
    earliest = np.full(len(distinct), len(lines))
    np.minimum.at(earliest, places, np.arange(len(lines)))
    copies = np.arange(len(lines)) > earliest[places]

    starts_character = _STARTS_CHARACTER[data]
    characters = np.concatenate([[0], np.cumsum(starts_character)])
    word_sizes = characters[found.ends] - characters[found.starts]
    counts = np.stack(
        [
            np.diff(first),
            np.diff(np.concatenate([[0], np.cumsum(word_sizes)])[first]),
            _per(_SYMBOL[data], edges),
            _per(copies, line_first),
            _per(covered, first),
        ],
        axis=1,
    )

    word_edges = np.append(np.searchsorted(word_line, lines), len(hashes))
    n = np.diff(word_edges)
    between = np.concatenate([begins, [len(data)]])
    size = np.maximum(ends - begins, 1)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    letters = np.maximum(_per(_LETTER[data], between), 1)
    features = np.stack(
        [
            np.ones(len(lines)),
            np.minimum(1, 4 * _per(_SYMBOL[data], between) / size),
            _per(_CAPITAL[data], between) / letters,
            _per(same, word_edges) / n,
            np.minimum(1, _per(_BAR[data], between) / n),
            np.minimum(1, _per(_SHOUT[data], between) / n),
            _per(covered, word_edges) / n,
            copies,
            n < 3,
        ],
        axis=1,
    ).astype(np.float32)
    return Measures(counts, features, n, line_first)


@dataclass
class LineModel:
    """A chain of two labels, 0 boilerplate and 1 content.

    ``weights`` add up to a line's vote for content; ``stay`` is what two
    neighbouring lines gain from the same label.
    """

    weights: np.ndarray
    stay: float

    def labels(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best labelling of each text's lines, found for all texts side by side."""
        votes = features @ self.weights
        out = np.zeros(len(votes), dtype=bool)
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        falling = -lengths[order]
        # With two labels only the lead of content over boilerplate counts; a
        # lead beyond the gain of staying decides the line before.
        lead = np.zeros(len(lengths))
        leads = np.zeros(len(votes))
        for t in range(int(lengths.max(initial=0))):
            on = order[: np.searchsorted(falling, -t, side="left")]
            lead[on] = votes[first[on] + t] + (np.clip(lead[on], -self.stay, self.stay) if t else 0)
            leads[first[on] + t] = lead[on]
        label = np.zeros(len(lengths), dtype=bool)
        for t in range(int(lengths.max(initial=0)) - 1, -1, -1):
            on = order[: np.searchsorted(falling, -t, side="left")]
            last = lengths[on] == t + 1
            pull = np.where(last, 0, np.where(label[on], self.stay, -self.stay))
            label[on] = leads[first[on] + t] + pull >= 0
            out[first[on] + t] = label[on]
        return out


def fit_chain(features: np.ndarray, first: np.ndarray, bad: np.ndarray) -> LineModel:
    """Maximum likelihood by gradient steps; ``bad`` tells which texts are bad as a whole."""
    starts = np.concatenate([np.arange(a, b, STRETCH_LINES) for a, b in zip(first[:-1], first[1:], strict=True)]).astype(int)
    ends = np.minimum(starts + STRETCH_LINES, first[np.searchsorted(first, starts, side="right")])
    places = starts[:, None] + np.arange(STRETCH_LINES)
    inside = places < ends[:, None]
    places = np.where(inside, places, 0)
    pairs = inside[:, 1:]
    x = features[places] * inside[..., None]
    from_bad = np.repeat(bad, np.diff(first))
    label = ~from_bad
    model = LineModel(np.zeros(FEATURES), 0.5)
    for _ in range(FITS):
        y = label[places]
        same = ((y[:, 1:] == y[:, :-1]) & pairs).sum()
        held = np.zeros(FEATURES + 1)
        for _ in range(STEPS):
            votes = x @ model.weights
            # Messages are the lead of content over boilerplate from either side.
            ahead, behind = np.zeros_like(votes), np.zeros_like(votes)
            through = lambda lead: np.logaddexp(lead + model.stay, 0) - np.logaddexp(lead, model.stay)
            for t in range(1, STRETCH_LINES):
                ahead[:, t] = through(ahead[:, t - 1] + votes[:, t - 1])
                u = STRETCH_LINES - 1 - t
                behind[:, u] = np.where(inside[:, u + 1], through(behind[:, u + 1] + votes[:, u + 1]), 0)
            content = 1 / (1 + np.exp(-np.clip(ahead + votes + behind, -30, 30)))
            left, right = (ahead + votes)[:, :-1], (votes + behind)[:, 1:]
            equal = np.logaddexp(left + right, 0) + model.stay
            agree = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - equal, -30, 30)))
            gradient = np.append(np.einsum("nt,ntf->f", (y - content) * inside, x), same - agree[pairs].sum()) / inside.sum()
            gradient[:-1] -= PENALTY * model.weights
            held = 0.99 * held + gradient**2
            step = STEP_SIZE * gradient / (np.sqrt(held) + 1e-6)
            model = LineModel(model.weights + step[:-1], float(np.clip(model.stay + step[-1], 0, MOST_STAY)))
        label = ~from_bad | model.labels(features, first)
    return model


def fit_lines(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LineModel | None:
    """The model of ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, quality``: 1 good, 0 bad).

    Uses at most ``sample_texts`` labelled texts of each kind, picked by a hash
    of their ids; None if a kind has none.
    """
    told = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = [told.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").toArrow()
    bad = sample.column("quality").to_numpy() == 0
    if bad.all() or not bad.any():
        return None
    data, offsets = text_buffers(sample.column("text"))
    found = [measure(data, offsets[at : end + 1]) for at, end in slices(offsets)]
    features = np.concatenate([f.features for f in found])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f.first) for f in found]))])
    return fit_chain(features, first, bad) if len(features) else None


def _judged(column: pa.Array, model: LineModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, content shares, base failures and verdicts of some texts."""
    data, offsets = text_buffers(column)
    counts, shares = [np.zeros((0, 5), dtype=np.int64)], [np.zeros(0)]
    for at, end in slices(offsets):
        found = measure(data, offsets[at : end + 1])
        content = model.labels(found.features, found.first) if model else np.ones(len(found.words), dtype=bool)
        sums = np.concatenate([[0], np.cumsum(found.words * content)])[found.first]
        counts.append(found.counts)
        shares.append(np.diff(sums) / np.maximum(1, found.counts[:, 0]))
    counted, share = np.concatenate(counts), np.concatenate(shares)
    words, repeated = counted[:, 0], counted[:, 4]
    failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
    return counted, share, failed, ~failed & (share >= 0.5)


def line_quality(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """:data:`QUALITY` for each row of ``docs`` (``doc_id, text``).

    ``word_chars`` counts the characters in words, ``n_symbols`` those of
    :data:`SYMBOLS`, ``n_dup_lines`` the lines equal to an earlier one and
    ``n_repeat_words`` the words in runs of five that the text repeats.
    """

    def judge(batches):
        for batch in portions(batches):
            counts, share, failed, kept = _judged(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, counts.T.copy()), pa.array(share), pa.array(failed), pa.array(kept)],
                names=[column.split()[0] for column in QUALITY.split(", ")],
            )

    return docs.select("doc_id", "text").mapInArrow(judge, QUALITY)


def keep_good(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is kept, with all their columns."""

    def keep(batches):
        for batch in portions(batches):
            yield batch.filter(pa.array(_judged(batch.column("text"), model)[3]))

    return docs.mapInArrow(keep, docs.schema)
