"""Search of many words at once in article text.

Words come as a table, as many as there are; nothing of them goes into the plan.
A word can only be in a text that holds all its runs of four characters, so each
word is looked up by the one run that the fewest texts hold, and then compared
with those texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vistalog.functions.kv import quote_regex
from vistalog.operators.components import settle

RUN_LENGTH = 4
#: Up to so many different runs go to every task, so that runs nobody asked for are dropped where the texts are read.
SENT_RUNS = 500_000
_PADDING = "\0" * (RUN_LENGTH - 1)
_RUNS = f"(?s)(?=(.{{{RUN_LENGTH}}}))"


def _runs_of_text(fields: Sequence[str]) -> Column:
    """Distinct runs of one to four characters that occur in any of the fields."""
    # The padding gives the last characters runs of their own and parts the fields.
    padded = F.concat(*[F.concat(F.coalesce(F.col(f), F.lit("")), F.lit(_PADDING)) for f in fields])
    whole = F.array_distinct(F.regexp_extract_all(padded, F.lit(_RUNS), F.lit(1)))
    beginnings = F.transform(whole, lambda run: F.array(*[F.substring(run, 1, n) for n in range(1, RUN_LENGTH + 1)]))
    return F.array_distinct(F.flatten(beginnings))


def texts_with_words(docs: DataFrame, words: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``word, <key>`` of every pair where a field of the text contains the word, each once.

    ``words`` holds distinct, non-empty values of ``word``.  A word is contained
    when its characters stand in a row in one field, also inside longer words;
    case counts and no character has a special meaning.  A NULL field contains
    nothing.  ``key`` must name each row of ``docs``.
    """
    short = F.length("word") < RUN_LENGTH
    in_word = F.when(short, F.array("word")).otherwise(F.regexp_extract_all("word", F.lit(_RUNS), F.lit(1)))
    asked = settle(words.select("word", F.explode(F.array_distinct(in_word)).alias("run")))
    runs = asked.select("run").distinct()
    if runs.count() <= SENT_RUNS:
        runs = F.broadcast(runs)
    # Taking texts apart is most of the work and its rows are needed twice.
    held = settle(docs.select(key, F.explode(_runs_of_text(fields)).alias("run")).join(runs, "run", "left_semi"))
    texts = held.groupBy("run").agg(F.count(F.lit(1)).alias("texts"))

    rarest = Window.partitionBy("word").orderBy(F.coalesce("texts", F.lit(0)), "run")
    anchors = (
        asked.join(texts, "run", "left")
        .withColumn("place", F.row_number().over(rarest))
        .filter("place = 1 AND texts IS NOT NULL")
        .select("word", "run")
    )
    possible = held.join(anchors, "run").select("word", key)
    contained = F.lit(False)
    for field in fields:
        contained = contained | F.coalesce(F.contains(F.col(field), F.col("word")), F.lit(False))
    return possible.join(docs.select(key, *fields), key).filter(contained).select("word", key)


def any_of_regex(words: Sequence[str]) -> str:
    """A regular expression that finds any of many words, which may not be empty.

    Words with the same beginning share it, so at each place of a text only those
    that may follow are tried, not all words in turn.
    """
    words, parts, at = sorted(set(words)), [], 0
    while at < len(words):
        end = at + 1
        while end < len(words) and words[end][0] == words[at][0]:
            end += 1
        group = words[at:end]
        shared = commonprefix([group[0], group[-1]])
        # Where the beginning is a word itself, longer words say nothing more.
        rest = "" if shared == group[0] else any_of_regex([word[len(shared) :] for word in group])
        parts.append(quote_regex(shared) + rest)
        at = end
    return f"(?:{'|'.join(parts)})"


def search_demand(searches: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``kw, searches, visitors, articles`` of every searched word; ``articles`` counts those that contain it."""
    asked = (
        searches.filter("action = 'search' AND kw <> ''")
        .groupBy("kw")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("mid").alias("visitors"))
    )
    found = texts_with_words(snapshot, asked.select(F.col("kw").alias("word")), "gid", ("title", "summary", "content"))
    counts = found.groupBy(F.col("word").alias("kw")).agg(F.count(F.lit(1)).alias("articles"))
    return asked.join(counts, "kw", "left").select(
        "kw", "searches", "visitors", F.coalesce("articles", F.lit(0).cast("bigint")).alias("articles")
    )
