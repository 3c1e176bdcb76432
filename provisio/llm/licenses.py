"""Licences of files: tags, TF-IDF match with known notices, headers and licence texts, then the nearest directory's licence."""

from __future__ import annotations

from importlib import resources
from json import dumps
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provisio.llm.store import stored

# Usual one-sentence notices, one a line, by SPDX identifier where there is one.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.\nLicensed under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all-rights-reserved": "All rights reserved.",
}
# Standard headers of source files, and paragraphs and titles that tell licences apart, one a line.
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by "
        "the Free Software Foundation, either version {1} of the License, or (at your option) any later version.\nGNU {0}GENERAL PUBLIC LICENSE Version {2}")
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                  "You may obtain a copy of the License at\nApache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
                    "this software without specific prior written permission.",
    "GPL-2.0": _GNU.format("", "2", "2, June 1991"),
    "GPL-3.0": _GNU.format("", "3", "3, 29 June 2007"),
    "LGPL-2.1": _GNU.format("Lesser ", "2.1", "2.1, February 1999"),
    "LGPL-3.0": _GNU.format("Lesser ", "3", "3, 29 June 2007"),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
           '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
           "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
               "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
_TAG = r"SPDX-License-Identifier:\s*(\(?[A-Za-z0-9][\w.+-]*\)?(?: +(?:AND|OR|WITH) +\(?[A-Za-z0-9][\w.+-]*\)?)*)"
_LEGAL = r"(?i)licen[cs]e|permission|redistribut"
_COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--|$)"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)\b"
_BETWEEN_WORDS = r"[^\p{L}\p{N}.-]+|[.-]+(?![\p{L}\p{N}])"


def _terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), _BETWEEN_WORDS)), "")


def license_texts() -> dict[str, str]:
    """The full texts that come with this package, by SPDX identifier."""
    folder = resources.files("provisio.llm") / "license_texts"
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", notices: dict[str, str] | None = None,
                  similarity: float = 0.8) -> DataFrame:
    """The licence of each file by its own text, or else by the nearest directory above it.

    Every line of a text is compared with every notice, and so is the whole text of a licence file
    (``LICENSE``, ``COPYING``, ``NOTICE`` and the like). Paragraphs, the comment at the top and whole
    licence files are compared with standard headers and full licence texts too. Texts are sets of
    words weighted by their rarity, among the notices or among the longer texts, and a match needs
    a cosine of ``similarity``. An SPDX tag comes first, then the full text of a licence
    file, then other matches by cosine, and "all rights reserved" only if there is nothing else.
    A licence file also holds for the files in its directory and below that have no licence of
    their own, up to the next directory with one; of several in a directory the best match counts.

    Returns the columns of ``files`` but the text, and ``license``, ``score`` and ``license_from``:
    ``file``, or the directory it comes from. All three are null without a licence. Null texts
    have no words, a null path no directory, and a repeated path is looked up for each row.
    """
    notices = NOTICES if notices is None else notices
    spark = files.sparkSession
    # A notice is a short sentence, and their number is the caller's: small enough for an expression.
    known_texts = [("notice", name, line) for name, lines in notices.items() for line in lines.split("\n")]
    known_texts += [("header", name, line) for name, lines in HEADERS.items() for line in lines.split("\n")]
    known_texts += [("text", name, text) for name, text in license_texts().items()]
    templates = spark.createDataFrame(known_texts, "kind string, name string, text string").select("kind", "name", _terms(F.col("text")).alias("terms")).collect()
    sets = [(r["name"], r["terms"]) for r in templates if r["kind"] == "notice"]
    long = [r for r in templates if r["kind"] != "notice"]
    known = sorted({term for _, terms in sets for term in terms})
    rarity = {term: (1 + log((1 + len(sets)) / (1 + sum(term in terms for _, terms in sets)))) ** 2 for term in known}
    unknown = (1 + log(1 + len(sets))) ** 2
    weights = F.create_map(*(F.lit(x) for item in rarity.items() for x in item))

    def weight(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + F.coalesce(F.try_element_at(weights, term), F.lit(unknown)))

    def found(rank: int, score: Column, name: str | Column) -> Column:
        """A match, or null if it is too weak; the greatest one counts."""
        name = F.lit(name) if isinstance(name, str) else name
        return F.when(score >= similarity, F.struct(F.lit(int(rank)).alias("rank"), score.alias("score"), name.alias("license")))

    def best(terms: Column) -> Column:
        scores = [found(name != "all-rights-reserved", (F.aggregate(F.array_intersect(terms, F.array(*map(F.lit, words))), F.lit(0.0), lambda total, term: total + F.try_element_at(weights, term))
                            / F.sqrt(weight(terms) * sum(rarity[term] for term in words))), name)
                  for name, words in sets]
        return F.array_max(F.array(*scores))

    # For each word of the headers and full texts: its weight and the templates that have it, frequent words first.
    holders_of: dict[str, list[int]] = {}
    for i, template in enumerate(long):
        for term in template["terms"]:
            holders_of.setdefault(term, []).append(i)
    squares = {term: (1 + log((1 + len(long)) / (1 + len(places)))) ** 2 for term, places in holders_of.items()}
    entries = {term: {"weight": squares[term], "places": holders_of[term]} for term in sorted(holders_of, key=lambda term: squares[term])}
    index = F.from_json(F.lit(dumps(entries)), "map<string, struct<weight: double, places: array<int>>>")
    strange = (1 + log(1 + len(long))) ** 2

    def weighed(terms: Column) -> Column:
        return F.transform(terms, lambda term: F.try_element_at(index, term))

    def alike(words: Column, kinds: tuple[str, ...], rank: int) -> Column:
        norm = F.aggregate(words, F.lit(0.0), lambda total, word: total + F.coalesce(word["weight"], F.lit(strange)))
        shared = lambda i: F.aggregate(words, F.lit(0.0), lambda total, word: total + F.when(F.array_contains(word["places"], i), word["weight"]).otherwise(0.0))
        return F.array_max(F.array(*(found(rank, shared(i) / F.sqrt(norm * sum(squares[term] for term in r["terms"])), r["name"])
                                     for i, r in enumerate(long) if r["kind"] in kinds)))

    name = F.element_at(F.split(F.col(path), "/"), -1)
    whole = F.when(F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)), F.array(text)).otherwise(F.array().cast("array<string>"))
    # A cosine of s takes a share of known words of at least s squared, as unknown ones weigh most.
    vocabulary = F.array(*map(F.lit, known))
    possible = lambda terms: F.size(F.array_intersect(terms, vocabulary)) >= F.greatest(F.lit(1.0), F.size(terms) * similarity**2)
    rest = [c for c in files.columns if c.lower() not in {text.lower(), "license", "score", "license_from"}]
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(content, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(_COMMENT)), False).cast("int")
    top = F.array_join(F.slice(lines, 1, F.when(code == 0, F.size(lines)).otherwise(code - 1)), "\n")
    # Lines without letters and digits, such as those of a comment sign only, part paragraphs.
    blocks = F.when(content.rlike(_LEGAL), F.filter(F.concat(F.split(content, r"\n[^\p{L}\p{N}\n]*\n"), F.array(top)), lambda block: block.rlike(_LEGAL)))
    tag = F.regexp_extract(content, _TAG, 1)
    scanned = (files.select(F.struct(*rest).alias("row"), F.col(path).alias("path"), F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)).alias("holds"),
                            F.transform(F.concat(lines, whole), _terms).alias("lines"), F.transform(blocks, _terms).alias("blocks"),
                            F.transform(F.filter(whole, lambda value: value.rlike(_LEGAL)), _terms).alias("whole"), tag.alias("tag"))
               .withColumn("lines", F.filter("lines", possible))
               .withColumn("own", F.array_max(F.concat(
                   F.transform("lines", best), F.coalesce(F.transform(F.transform("blocks", weighed), lambda words: alike(words, ("header", "text"), 1)), F.array()),
                   F.coalesce(F.transform(F.transform("whole", weighed), lambda words: alike(words, ("text",), 2)), F.array()),
                   F.array(F.when(F.col("tag") != "", found(3, F.lit(1.0), F.col("tag")))))))
               .select("row", "path", "holds", "own", F.monotonically_increasing_id().alias("node")))
    scanned = stored(scanned)

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    holders = stored(scanned.where("holds and own is not null").groupBy(folder.alias("folder")).agg(F.max("own").alias("given")))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    nearest = (scanned.where("own is null and path is not null").select("node", F.explode(F.array_distinct(above)).alias("folder"))
               .join(holders, "folder").groupBy("node").agg(F.max_by(F.struct("given", "folder"), F.length("folder")).alias("nearest")))
    return scanned.join(nearest, "node", "left").select(
        "row.*", F.coalesce("own.license", "nearest.given.license").alias("license"), F.coalesce("own.score", "nearest.given.score").alias("score"),
        F.when(F.col("own").isNotNull(), F.lit("file")).otherwise(F.col("nearest.folder")).alias("license_from"))
