"""Licence of every file: from its own notice, or from the nearest directory above.

Lines, comments and their paragraphs that speak of a licence, and the whole text
of licence files, are compared with known notices and licence texts by the cosine
of their TF-IDF vectors, which only hold the words that occur.  A licence file settles its directory; a file without a notice
of its own takes the licence of the nearest directory above it that has one.

Each distinct notice is compared once and each distinct directory inherits once,
however many files share them.  Everything runs as DataFrame expressions.

Defined results: a file with a null or empty text has no notice and inherits.
Without a matching notice or directory the licence is null.  Among equal scores
the alphabetically first licence wins.  A null path has no directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistalog.operators.components import settle

#: A text with one of these speaks of a licence.
CUES = r"(?i)licen[cs]e|copyright|public domain|permission is hereby granted|permission to use|redistribution|free software"
#: Comments between marks, and lines that are no comment up to their end.
COMMENTS = r'(?s)/\*.*?\*/|<!--.*?-->|""".*?"""'
CODE_LINES = r"(?m)^(?![ \t]*(?:#|//|--|;|%|dnl |\r?$)).*$"
#: Lines without letters and digits part paragraphs, also inside a comment.
PARAGRAPH_ENDS = r"\n[^\p{L}\p{N}\n]*(?=\n)"
#: Lines that name the owner, not the licence.
OWNERS = r"(?im)^.*copyright\s*(?:\(c\)|©|\d{4}).*$"
#: Names of files that hold the licence of their directory.
LICENSE_FILES = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
LEAST_SCORE = 0.6

#: Whole licence texts, each named by its SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License
as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
_GNU_REST = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details.
You should have received a copy of the GNU {0}General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
_GNU_KINDS = [("AGPL-3.0", "Affero ", "3"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3")]
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

#: Notices as they stand in headers, and titles of licence texts, by SPDX identifier.
NOTICES = [
    *((name, _GNU.format(kind, version)) for name, kind, version in _GNU_KINDS),
    *((name, (_GNU + _GNU_REST).format(kind, version)) for name, kind, version in _GNU_KINDS),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", _APACHE),
    (
        "Apache-2.0",
        _APACHE
        + """ Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    ),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work has been dedicated to the public domain."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def known_notices(spark: SparkSession) -> DataFrame:
    """``license, notice``: header notices and whole licence texts."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(NOTICES + texts, "license string, notice string")


def _candidates(text: Column, named: Column) -> Column:
    """The parts of a file that may be its notice: lines, whole comments or the whole licence file, and their paragraphs."""
    speaking = lambda parts: F.filter(parts, lambda part: part.rlike(CUES))
    comments = F.concat(F.regexp_extract_all(text, F.lit(COMMENTS), F.lit(0)), F.split(F.regexp_replace(text, CODE_LINES, "\0"), "\0"))
    blocks = F.transform(speaking(F.when(named, F.array(text)).otherwise(comments)), lambda block: F.regexp_replace(block, OWNERS, ""))
    paragraphs = F.flatten(F.transform(blocks, lambda block: F.split(block, PARAGRAPH_ENDS)))
    return F.array_distinct(speaking(F.concat(F.split(text, r"\r?\n"), blocks, paragraphs)))


def _vectors(texts: DataFrame, key: str, idf: DataFrame, unseen: Column) -> DataFrame:
    """``key, term, weight`` of unit length for each distinct ``notice``."""
    terms = texts.select(key, F.explode(F.regexp_extract_all(F.lower("notice"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).alias("term"))
    weights = terms.groupBy(key, "term").count().join(idf, "term", "left").select(key, "term", (F.col("count") * F.coalesce("idf", unseen)).alias("w"))
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weights.join(norms, key).select(key, "term", (F.col("w") / F.col("norm")).alias("weight"))


def matched_notices(notices: DataFrame, known: DataFrame) -> DataFrame:
    """``notice, license, score``: the most similar known notice of each distinct one, if similar enough."""
    known = known.select("license", "notice").distinct().withColumn("known", F.sha2(F.concat_ws("\n", "license", "notice"), 256))
    total = known.count()
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("notice"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))
    idf = known.select(words.alias("term")).groupBy("term").agg((F.log(F.lit(1.0 + total) / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    unseen = F.log(F.lit(1.0 + total)) + 1
    theirs = _vectors(known, "known", idf, unseen).withColumnRenamed("weight", "theirs")
    found = notices.select("notice").distinct().withColumn("found", F.sha2("notice", 256))
    scores = _vectors(found, "found", idf, unseen).join(theirs, "term").groupBy("found", "known").agg(F.sum(F.col("weight") * F.col("theirs")).alias("score"))
    best = (
        scores.filter(F.col("score") >= LEAST_SCORE)
        .join(known.select("known", "license"), "known")
        .groupBy("found")
        .agg(F.min(F.struct((-F.round("score", 9)).alias("below"), "license")).alias("best"))
    )
    return found.join(best, "found").select("notice", "best.license", (-F.col("best.below")).alias("score"))


def scan_licenses(files: DataFrame, known: DataFrame) -> DataFrame:
    """``path, license, score, directory`` for each row of ``files`` (``path, text``).

    ``known`` has ``license, notice``.  ``score`` belongs to the file's own
    notice; ``directory`` is where an inherited licence comes from.  A file
    without a path has no result but its row.

    The texts are read once: what may be a notice is stored beside its path.
    """
    above = F.regexp_replace("path", r"/?[^/]*$", "")
    named = F.coalesce(F.col("path").rlike(LICENSE_FILES), F.lit(False))
    notices = F.when(F.col("text").rlike(CUES), _candidates(F.col("text"), named))
    files = settle(files.select("path", named.alias("named"), notices.alias("notices")))
    speaking = files.select("path", "named", F.explode("notices").alias("notice"))
    own = (
        speaking.join(matched_notices(speaking, known), "notice")
        .groupBy("path", "named")
        .agg(F.min(F.struct((-F.col("score")).alias("below"), "license")).alias("best"))
        .select("path", "named", "best.license", (-F.col("best.below")).alias("score"))
    )
    settled = (
        own.filter("named")
        .groupBy(above.alias("above"))
        .agg(F.min(F.struct((-F.col("score")).alias("below"), "license")).alias("best"))
        .select("above", F.col("best.license").alias("given"))
    )
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    inherited = (
        files.select(above.alias("directory")).distinct().dropna()
        .select("directory", F.explode(F.array_distinct(ancestors)).alias("above"))
        .join(settled, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest"))
        .select("directory", F.col("nearest.above").alias("giver"), F.col("nearest.given").alias("given"))
    )
    return (
        files.select("path", above.alias("directory"))
        .join(own.select("path", "license", "score"), "path", "left")
        .join(inherited, "directory", "left")
        .select("path", F.coalesce("license", "given").alias("license"), "score", F.when(F.col("license").isNull(), F.col("giver")).alias("directory"))
    )
