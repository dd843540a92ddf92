"""Token counts without token ids.

Each distinct pre-token is split into pieces once per worker, and only the number
of its pieces is kept.  A document is a table of how often each pre-token occurs
in it.  Joined with the numbers of pieces, it adds up to the document's tokens.

The join happens inside each task, on the slice of texts in hand, because the
table of pre-token frequencies of all documents is larger than the texts
themselves: shuffling it would cost more than counting.

Defined results: a null or empty text has no tokens.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from vistalog.llm.bpe import BytePairs
from vistalog.llm.pretokens import PreTokens, pretokens_of, text_slices
from vistalog.llm.text_arrays import portions

#: Pre-tokens whose number of pieces a worker keeps; it begins anew beyond that.
HELD_PRETOKENS = 1_000_000


def frequencies(found: PreTokens, places: np.ndarray, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each text holds each distinct pre-token: text, pre-token and number, without zeros."""
    texts = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    rows, pairs = pd.factorize(texts * distinct + places)
    return *np.divmod(pairs, max(distinct, 1)), np.bincount(rows, minlength=len(pairs))


def piece_counts(pairs: BytePairs, found: PreTokens, keys: np.ndarray, where: np.ndarray, held: dict[int, int]) -> np.ndarray:
    """Number of pieces of each distinct pre-token."""
    if len(held) + len(keys) > HELD_PRETOKENS:
        held.clear()
    listed = keys.tolist()
    counts = np.array(list(map(held.get, listed, repeat(-1))), dtype=np.int64)
    new = np.flatnonzero(counts < 0)
    if len(new):
        counts[new] = pairs.encode([found.string(k) for k in where[new].tolist()])[1]
        held.update(zip(keys[new].tolist(), counts[new].tolist(), strict=True))
    return counts


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs`` (``doc_id, text``).

    ``tokenizer_path`` is a JSON tokenizer description with byte-level BPE.
    Its special token counts as one where a text spells it out; none are added.
    """
    pairs = BytePairs.from_json(tokenizer_path)

    def run(batches):
        held = _HELD.setdefault(pairs.key, {})
        for batch in portions(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts = [np.zeros(0, dtype=np.int64)]
            for at, end in text_slices(texts):
                found = pretokens_of(texts[at:end], pairs.special and pairs.special[0])
                keys, where, places = found.distinct()
                pieces = piece_counts(pairs, found, keys, where, held)
                text, pretoken, n = frequencies(found, places, len(keys))
                counts.append(np.bincount(text, n * pieces[pretoken], end - at).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(np.concatenate(counts), pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")


#: Of each vocabulary used by this worker, the pieces of pre-tokens by their hash.
_HELD: dict[str, dict[int, int]] = {}
