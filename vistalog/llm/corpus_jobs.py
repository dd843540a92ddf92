"""The operators over a table folder, with the settings used in production.

Each job takes the session and the folder that holds ``documents``, ``labels``
and ``pages`` as Parquet.  Vocabulary files are looked up in the folder that
``tokenizers`` names, by default the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistalog.llm import bpe, chat, collocations, fingerprints, html_extract, line_quality, minhash, packing, runs, token_counts, toxicity, url_filter

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: A document over this many tokens is reported.
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies by two-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words=2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted, n_offending``; a fifth of the labels is held out to measure with."""
    docs, held_out = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    return toxicity.toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    texts = html_extract.extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids of every document and of what they decode to."""
    ids = bpe.encode_and_decode(_table(spark, folder, "documents"), _vocabulary(tokenizers, "byte_bpe_50k.tiktoken"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _table(spark, folder, "documents")
    return line_quality.line_quality(docs, line_quality.fit_lines(docs, _table(spark, folder, "labels")))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How far a fingerprint moves when the second half of a text is replaced by the next document's beginning."""
    pairs = fingerprints.with_next_text(_table(spark, folder, "documents"))
    return fingerprints.half_replaced(pairs)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _vocabulary(tokenizers, "byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document."""
    counts = token_counts.token_counts(_table(spark, folder, "documents"), _vocabulary(tokenizers, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of :data:`URL_RULES` on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats rows of ``conv_id, turn, role, text`` and reads each conversation back from the result."""
    content = turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("content"))
    return chat.read_back(chat.format_turns(content))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language, among phrases found 100 times or more."""
    return collocations.collocations(_table(spark, folder, "documents"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Runs of every text that repeat four times or more, with digests of all of them and of the text without them."""
    line = "concat(run.start, ',', run.length, ',', run.period, '\n')"
    return runs.periodic_runs(docs).selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "strongest.*",
        "1000 * strongest.length div strongest.period AS exponent_milli",
        f"sha2(array_join(transform(runs, run -> {line}), ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
