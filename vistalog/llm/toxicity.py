"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only whole documents are labelled, yet a few sentences make a document toxic.
Each sentence gets a probability from its words and word beginnings (which also
catch inflected and compound forms).  A document is toxic if any sentence is:
its probability is the noisy-or of theirs.  A sentence without any known word
says nothing and stays out of it, so a text does not turn toxic by its length.
The weights are fitted through that combination, from document labels alone, so
the fitted model can point at the offending sentences.

Sentences end at ``.``, ``!``, ``?`` or a line break; words are runs of letters.

Defined results: a text without any known word, also a null or empty one, scores
0.  Without labelled texts of both kinds every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.llm.text_arrays import mix, portions, slices, text_buffers, words_of

#: Bytes of a word that also count as features of their own, from its start.
BEGINNINGS = (4, 5, 6)
#: Labelled texts of each kind that the model is fitted on at most.
SAMPLE_TEXTS = 2000
#: A feature is kept if it is found in so many toxic texts, also as a share of them, and leans to them this much.
LEAST_TEXTS, LEAST_SHARE, LEAST_LEAN = 4, 0.006, 3.0
#: One found in a smaller share of them is kept if it leans to them this much.
RARE_LEAN = 20.0
STEPS, STEP_SIZE, PENALTY = 200, 0.3, 1e-4
#: Log-odds of a sentence before its known words add theirs.
START = -8.0

_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_SENTENCE_ENDS = np.zeros(256, dtype=bool)
_SENTENCE_ENDS[list(b".!?\n")] = True


@dataclass
class Sentences:
    """Features of the sentences of some texts, one row of ``features`` a word."""

    features: np.ndarray
    sentence: np.ndarray  # of each word
    first: np.ndarray  # index of each text's first sentence with a word; one more entry than texts
    spans: np.ndarray  # where each sentence begins and ends, in bytes of its text


def sentences_of(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    words = words_of(data, offsets, _SEPARATORS)
    edges = offsets - offsets[0]
    features = [words.hashes]
    for size in BEGINNINGS:
        ends = np.minimum(words.ends, words.starts + size)
        features.append(mix(words.runs.of(words.starts, ends) + np.uint64(size)))
    breaks = np.union1d(edges, np.flatnonzero(_SENTENCE_ENDS[words.data]) + 1)
    at = np.searchsorted(breaks, words.starts, side="right") - 1
    used, sentence = np.unique(at, return_inverse=True)
    begins, ends = breaks[used], breaks[np.minimum(used + 1, len(breaks) - 1)]
    first = np.append(np.searchsorted(begins, edges[:-1]), len(used))
    own = edges[np.repeat(np.arange(len(edges) - 1), np.diff(first))]
    return Sentences(np.stack(features, axis=1), sentence, first, np.stack([begins - own, ends - own], axis=1))


@dataclass
class ToxicityModel:
    """Log-odds that each known feature adds to its sentence; ``keys`` are sorted."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        """Probability that each sentence is toxic; 0 without any known feature."""
        scores = np.zeros(len(found.spans))
        if len(self.keys):
            places = np.minimum(np.searchsorted(self.keys, found.features), len(self.keys) - 1)
            word, column = np.nonzero(self.keys[places] == found.features)
            sentence = found.sentence[word]
            log_odds = self.bias + np.bincount(sentence, self.weights[places[word, column]], len(scores))
            scores[sentence] = 1 / (1 + np.exp(-np.clip(log_odds[sentence], -30, 30)))
        return scores

    def scores(self, found: Sentences, of_sentences: np.ndarray | None = None) -> np.ndarray:
        """Noisy-or of each text's sentences."""
        each = self.sentence_scores(found) if of_sentences is None else of_sentences
        clean = np.concatenate([[0], np.cumsum(np.log1p(-np.minimum(each, 1 - 1e-12)))])[found.first]
        return 1 - np.exp(np.diff(clean))


def _leaning(parts: list[Sentences], toxic: np.ndarray) -> np.ndarray:
    """The features found in enough toxic texts, and much more often there than in clean ones."""
    by_kind: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    text = 0
    for found in parts:
        cuts = np.searchsorted(found.sentence, found.first)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            by_kind[int(toxic[text])].append(np.unique(found.features[a:b]))
            text += 1
    keys, in_toxic = np.unique(np.concatenate(by_kind[1]), return_counts=True)
    enough = in_toxic >= LEAST_TEXTS
    keys, in_toxic = keys[enough], in_toxic[enough]
    in_clean = np.zeros(len(keys))
    for features in by_kind[0]:
        in_clean += np.isin(keys, features, assume_unique=True)
    lean = (in_toxic + 0.1) / toxic.sum() / ((in_clean + 0.1) / (~toxic).sum())
    return keys[lean >= np.where(in_toxic >= LEAST_SHARE * toxic.sum(), LEAST_LEAN, RARE_LEAN)]


def fit(parts: list[Sentences], toxic: np.ndarray) -> ToxicityModel:
    """Maximum likelihood of document labels under the noisy-or, by gradient steps."""
    keys = _leaning(parts, toxic)
    model = ToxicityModel(keys, np.full(len(keys), 1.0), START)
    if not len(keys):
        return model
    text = np.repeat(np.arange(len(toxic)), np.concatenate([np.diff(found.first) for found in parts]))
    features, owners, sentences = [], [], 0
    for found in parts:
        places = np.minimum(np.searchsorted(keys, found.features), len(keys) - 1)
        word, column = np.nonzero(keys[places] == found.features)
        features.append(places[word, column])
        owners.append(found.sentence[word] + sentences)
        sentences += len(found.spans)
    # Only sentences with a known feature take part.
    feature, held = np.concatenate(features), np.zeros(len(keys))
    known, sentence = np.unique(np.concatenate(owners), return_inverse=True)
    text, sentences = text[known], len(known)
    for _ in range(STEPS):
        log_odds = np.bincount(sentence, model.weights[feature], sentences) + model.bias
        each = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        clean = np.bincount(text, np.log1p(-np.minimum(each, 1 - 1e-12)), len(toxic))
        some = np.maximum(-np.expm1(clean), 1e-12)
        # A toxic text credits each sentence with its share; a clean one blames every sentence.
        pull = np.where(toxic[text], each * np.exp(clean)[text] / some[text], -each)
        gradient = np.bincount(feature, pull[sentence], len(keys)) - PENALTY * len(toxic) * model.weights / 100
        held += gradient**2
        model.weights = model.weights + STEP_SIZE * gradient / (np.sqrt(held) + 1e-9)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel | None:
    """The model of ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, toxic``: 1 or 0).

    Uses at most ``sample_texts`` labelled texts of each kind, picked by a hash
    of their ids; None if a kind has none.
    """
    told = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [told.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").toArrow()
    toxic = sample.column("toxic").to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    data, offsets = text_buffers(sample.column("text"))
    return fit([sentences_of(data, offsets[at : end + 1]) for at, end in slices(offsets)], toxic)


def toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score, offending`` for each row of ``docs`` (``doc_id, text``).

    ``offending`` holds ``start, end, score`` of each sentence that is toxic
    more likely than not; the places count bytes of the UTF-8 text.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def score(batches):
        for batch in portions(batches):
            data, offsets = text_buffers(batch.column("text"))
            scores, spans = [np.zeros(0)], []
            for at, end in slices(offsets):
                if not model:
                    scores.append(np.zeros(end - at))
                    spans += [[]] * (end - at)
                    continue
                found = sentences_of(data, offsets[at : end + 1])
                each = model.sentence_scores(found)
                scores.append(model.scores(found, each))
                bad = np.flatnonzero(each >= 0.5)
                cuts = np.searchsorted(bad, found.first)
                rows = [{"start": int(a), "end": int(b), "score": float(p)} for (a, b), p in zip(found.spans[bad], each[bad], strict=True)]
                spans += [rows[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.concatenate(scores)), pa.array(spans, pa.list_(span))],
                names=["doc_id", "score", "offending"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    )


def keep_clean(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below one half, with all their columns."""

    def keep(batches):
        for batch in portions(batches):
            data, offsets = text_buffers(batch.column("text"))
            scores = [model.scores(sentences_of(data, offsets[at : end + 1])) for at, end in slices(offsets)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < 0.5))

    return docs.mapInArrow(keep, docs.schema) if model else docs
