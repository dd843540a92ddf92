"""Allow and block rules for URLs, looked up by hash prefix.

Every URL is expanded into its host suffixes (``a.b.org``, ``b.org``, ``org``)
joined with the beginnings of its path, a rule being such an expression too.
Expressions meet in an equi-join on a short prefix of their SHA-256 digest; the
full digest then confirms the match, and the longest rule wins.

Only path beginnings as long as that of some rule are made, so the expansion
grows with the host's labels and the few lengths in use, not with the path.
Everything runs as DataFrame expressions; the rules may be any number of rows.

Defined results: a null URL, or one without ``://``, has an empty host and path
and fits no rule.  What fits no rule has the verdict ``default``.  If two rules
of the same length fit, the one with the longer host wins, then ``block``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that the join compares.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path starts with its own.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    told = rules.select(
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        F.length("host").alias("host_length"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("rule_digest"),
    ).withColumn("prefix", F.left("rule_digest", F.lit(PREFIX_DIGITS)))
    # As many numbers as there are different path lengths among the rules.
    lengths = [n for n, in rules.select(F.length("path")).distinct().collect() if n is not None]

    # Each distinct host and path is looked up once, however many pages share it.
    places = urls.filter("host <> ''").select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (
        places.select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(fitting).alias("n"))
        .select("host", "path", F.sha2(F.concat_ws("\n", "suffix", F.expr("left(path, n)")), 256).alias("digest"))
        .withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS)))
    )
    rank = F.struct(F.length("rule"), "host_length", (F.col("rule_verdict") == "block").cast("int"), "rule", "rule_verdict")
    matched = (
        expressions.join(told, "prefix")
        .filter("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", "best.rule", "best.rule_verdict")
    )
    return urls.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", F.lit(default)).alias("verdict")
    )
