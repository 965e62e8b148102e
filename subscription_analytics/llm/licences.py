"""Which licence each file of a tree is under.

A notice is compared with licence templates by the cosine of their TF-IDF
vectors. A file's own notice counts first. Without one, the file inherits from
the nearest directory above it that has a licence file. Everything is
DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache, reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_analytics.llm.shared import written

_GNU = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
        "later version.")
_GNU_LICENCES = [("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"),
                 ("LGPL-2.0", "Library General Public", "2"), ("LGPL-2.1", "Lesser General Public", "2.1"),
                 ("LGPL-3.0", "Lesser General Public", "3"), ("AGPL-3.0", "Affero General Public", "3")]
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Licence and wording of notices inside files. A licence may have several wordings.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("ISC", "This project is licensed under the terms of the ISC license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                 "Documentation License, Version 1.3 or any later version published by the Free Software Foundation."),
    ("Proprietary", "All rights reserved."),
    *[(licence, _GNU.format(kind, name, version)) for licence, name, version in _GNU_LICENCES for kind in ("program", "library")],
    *[(licence, f"This work is licensed under the GNU {name} License, version {version}.")
      for licence, name, version in _GNU_LICENCES],
    *[(licence, f"GNU {name} License Version {version}") for licence, name, version in _GNU_LICENCES],
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in _CREATIVE_COMMONS],
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for short, name in _CREATIVE_COMMONS.items()],
]
MIN_COSINE = 0.75
#: Full texts of up to so many words are also looked for inside other files.
SHORT_TEXT = 300
#: Notices of up to so many words name a version, which then has to be the same.
SHORT_NOTICE = 60
#: A notice is looked for around so many of its template's longest words, which are rare in other text.
ANCHORS = 2
#: Files that speak for their directory.
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[sc]e|copying|notice)(\.(txt|md|rst))?$"
#: How a file names its licence by identifier, alone or with others.
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)"

#: Words too common in any English text to tell a licence; they weigh less.
COMMON = {"a", "all", "and", "any", "are", "by", "for", "in", "is", "of", "or", "that", "the", "this", "to", "under", "with"}
#: Words that make another licence of an otherwise equal name. A notice must have those of its template and no others.
NAME_PARTS = {"affero", "lesser", "nc", "nd", "noncommercial", "noderivatives", "sa", "sharealike"}
#: In this many words from its start, a full text has given its name.
TITLE = 12

_SEPARATORS = r"[^a-z0-9.]+|\.+(?![0-9])"
#: "v2.0", "2.0" and "2" are one version.
_VERSION = r"\bv(?=[0-9])|(?<=[0-9])\.0(?!\.?[0-9])"


@cache
def full_texts() -> list[tuple[str, str]]:
    """Licences and their full texts, which licence files are compared with as a whole."""
    folder = resources.files(__package__) / "licence_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def scan(files: DataFrame, templates: list[tuple[str, str]] | None = None,
         min_cosine: float = MIN_COSINE) -> DataFrame:
    """Add ``licence``, ``similarity`` and ``inherited_from`` to every row of ``files`` (``path, text``).

    A notice may stand anywhere in a file and be wrapped over any lines: it is as
    many words around a long word of a template as the template has. Unless
    ``templates`` are given, short licences are also looked for in full, licence
    files are compared with full texts as a whole, and an SPDX identifier is taken
    as it stands. The best match of at least ``min_cosine`` counts, the first
    licence in alphabetical order among equals. An identifier goes first, then a
    whole full text, then a notice, and last a mere reservation of rights.
    ``inherited_from`` is the directory whose licence file decided, "" for the
    top, and null for a notice of the file's own. A file without either has three
    nulls, as has one with a null path. Null and empty text has no notice; very
    long text is searched to its end. Rows that repeat a path share the best
    notice among them. Input columns named like the three results are replaced.
    """
    results = ["licence", "similarity", "inherited_from"]
    columns = [c for c in files.columns if c not in results]
    texts = files.select("path", F.col("text").cast("string")).where("path IS NOT NULL AND text IS NOT NULL")
    if templates:
        found = _notices(texts, templates, min_cosine)
    else:
        short = [(name, text) for name, text in full_texts() if len(_words(text)) <= SHORT_TEXT]
        found = _notices(texts, TEMPLATES + short, min_cosine).union(_whole_files(texts, min_cosine)).union(_identifiers(texts))
    order = F.struct(F.when(F.col("licence") == "Proprietary", 9).otherwise(F.col("rank")),
                     -F.col("similarity"), F.col("licence"))
    own = written(found.groupBy("path").agg(F.min_by(F.struct("licence", "similarity"), order).alias("best")), "notices")
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    holders = (own.where(F.col("path").rlike(LICENCE_FILE))
               .groupBy(directory.alias("holder")).agg(F.max("best").alias("best")))
    # Resolved once for each directory: join its ancestors, itself included, and take the longest.
    steps = F.split("directory", "/")
    ancestors = F.when(F.col("directory") == "", F.array(F.lit(""))).otherwise(F.concat(
        F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)),
                                        lambda n: F.array_join(F.slice(steps, 1, n), "/"))))
    inherited = (files.select(directory.alias("directory")).where("directory IS NOT NULL").distinct()
                 .select("directory", F.explode(ancestors).alias("holder")).join(holders, "holder")
                 .groupBy("directory").agg(F.max_by(F.struct("holder", "best"), F.length("holder")).alias("above")))
    rows = files.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("path").alias("file"),
                        directory.alias("directory"))
    return (rows.join(own.withColumnRenamed("path", "file"), "file", "left").join(inherited, "directory", "left")
            .select("row.*", F.coalesce("best.licence", "above.best.licence").alias("licence"),
                    F.coalesce("best.similarity", "above.best.similarity").alias("similarity"),
                    F.when(F.col("best").isNull(), F.col("above.holder")).alias("inherited_from")))


def _words(text: str) -> list[str]:
    return [w for w in re.split(_SEPARATORS, re.sub(_VERSION, "", text.lower())) if w]


def _word_array(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), _VERSION, ""), _SEPARATORS), "")


def _identifiers(files: DataFrame) -> DataFrame:
    """Licences that files name by identifier: ``path, similarity, licence, rank``. "GPL-3.0-or-later" counts as "GPL-3.0"."""
    named = F.regexp_replace(F.regexp_extract("text", IDENTIFIER, 1), r"-only\b|-or-later\b|\+", "")
    return (files.where(F.col("text").contains("SPDX-License-Identifier:"))
            .select("path", F.lit(1.0).alias("similarity"), named.alias("licence"), F.lit(0).alias("rank")).where("licence <> ''"))


def _notices(files: DataFrame, templates: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """Templates that some words of a file match: ``path, similarity, licence, rank``."""
    weights = _weights(templates)
    anchors = []
    for number, (_, text) in enumerate(templates):
        words = _words(text)
        rare = sorted(set(words) - COMMON, key=lambda w: (-len(w), w))[:ANCHORS]
        must = set(words) & NAME_PARTS
        if len(words) <= SHORT_NOTICE:
            must |= {w for w in words if w[0].isdigit()}
        anchors += [(w, number, words.index(w), len(words), sorted(must)) for w in rare]
    windows = files.sparkSession.createDataFrame(
        anchors, "anchor string, template int, before int, length int, must array<string>")
    # What a word can be the anchor of decides how much of the text around it is kept.
    reach = {w: (max(a[2] for a in anchors if a[0] == w), max(a[3] - a[2] for a in anchors if a[0] == w))
             for w in sorted({a[0] for a in anchors})}
    longest_before = F.create_map(*[F.lit(x) for w, (before, _) in reach.items() for x in (w, before)])
    longest_after = F.create_map(*[F.lit(x) for w, (_, after) in reach.items() for x in (w, after)])

    def around(word: Column, at: Column) -> Column:
        begin = F.greatest(at - longest_before[word], F.lit(0))
        return F.when(word.isin(*reach), F.struct(
            word.alias("anchor"), (at - begin).alias("at"),
            F.slice("words", begin + 1, at - begin + longest_after[word]).alias("words")))

    parts = [w for w in reach if not any(v in w for v in reach if v != w)]
    hits = (files.where(_holds_any(F.lower("text"), parts)).select("path", _word_array(F.col("text")).alias("words"))
            .select("path", F.explode(F.filter(F.transform("words", around), lambda hit: hit.isNotNull())).alias("hit")))
    begin = F.greatest(F.col("hit.at") - F.col("before"), F.lit(0))
    units = (hits.join(F.broadcast(windows), F.col("hit.anchor") == F.col("anchor"))
             .select("path", "template", "must", F.slice("hit.words", begin + 1, F.col("length")).alias("words"))
             .where((F.size(F.array_except("must", "words")) == 0) & (F.size(F.array_except(
                 F.array_intersect("words", F.lit(sorted(NAME_PARTS))), "must")) == 0)))
    return _similar(units, templates, weights, min_cosine).withColumn("rank", F.lit(2))


def _whole_files(files: DataFrame, min_cosine: float) -> DataFrame:
    """Full texts that licence files match as a whole and by name: ``path, similarity, licence, rank``."""
    templates = full_texts()
    names = files.sparkSession.createDataFrame(
        [(n, sorted(NAME_PARTS & set(_words(text)[:TITLE]))) for n, (_, text) in enumerate(templates)],
        "template int, name array<string>")
    named = F.array_sort(F.array_intersect(F.slice("words", 1, TITLE), F.lit(sorted(NAME_PARTS))))
    units = (files.where(F.col("path").rlike(LICENCE_FILE)).select("path", _word_array(F.col("text")).alias("words"))
             .withColumn("name", named).join(F.broadcast(names), "name").select("path", "template", "words"))
    return _similar(units, templates, _weights(templates), min_cosine).withColumn("rank", F.lit(1))


def _weights(templates: list[tuple[str, str]]) -> dict[str, float]:
    """Inverse document frequency of the templates' words."""
    frequency = Counter(w for _, text in templates for w in set(_words(text)))
    return {w: (1 + math.log((1 + len(templates)) / (1 + n))) * (0.3 if w in COMMON else 1) for w, n in frequency.items()}


def _similar(units: DataFrame, templates: list[tuple[str, str]], weights: dict[str, float], min_cosine: float) -> DataFrame:
    """Cosine of each unit's ``words`` and its ``template``, from ``min_cosine`` on: ``path, similarity, licence``."""
    vectors = []
    for number, (_, text) in enumerate(templates):
        vector = {w: n * weights[w] for w, n in Counter(_words(text)).items()}
        norm = math.sqrt(sum(x * x for x in vector.values()))
        vectors += [(number, w, x / norm) for w, x in vector.items()]
    spark = units.sparkSession
    shares = spark.createDataFrame(vectors, "template int, word string, share double")
    weight = spark.createDataFrame(list(weights.items()), "word string, weight double")
    licences = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(templates)], "template int, licence string")
    unit = ["path", "template", "unit"]
    # The hash comes first by itself: beside the explode it would be taken again for every word.
    counts = (units.select("path", "template", F.xxhash64("words").alias("unit"), "words")
              .select(*unit, F.explode("words").alias("word"))
              .groupBy(*unit, "word").agg(F.count("*").alias("times")))
    value = F.col("times") * F.coalesce("weight", F.lit(1 + math.log(1 + len(templates))))
    return (counts.join(F.broadcast(weight), "word", "left").join(F.broadcast(shares), ["template", "word"], "left")
            .groupBy(*unit).agg((F.sum(value * F.coalesce("share", F.lit(0.0))) / F.sqrt(F.sum(value * value))).alias("cosine"))
            .join(F.broadcast(licences), "template")
            .select("path", F.round("cosine", 9).alias("similarity"), "licence").where(F.col("similarity") >= min_cosine))


def _holds_any(text: Column, parts: list[str]) -> Column:
    """Whether ``text`` contains one of the parts. The lambda has it computed once."""
    return F.exists(F.array(text), lambda t: reduce(or_, [t.contains(part) for part in parts]))
