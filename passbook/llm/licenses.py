"""Licences of files: notices matched to templates, and inherited down the folders.

A file's own notice is the sentence, standard header or licence text closest to
a licence template by TF-IDF cosine.  Files without one take the licence of the
nearest folder above them that holds a licence file: a file named as one, or one
that says a licence text and next to nothing else.  Of very long licences only the
beginning is known, so their files need the name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passbook.llm.storage import stored

#: Sentences by which texts name each licence (SPDX identifiers).
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution. """
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission. """
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free
Software Foundation, either version {} of the License, or (at your option) any later version."""
_GNU_TEXT = """GNU {} Version {} Copyright (C) {} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim
copies of this license document, but changing it is not allowed."""
#: Standard headers, and licence texts or how they begin.
BODIES = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
    License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
    merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
    to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies
    or substantial portions of the Software."""),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_3 + _BSD_END),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
    provided that the above copyright notice and this permission notice appear in all copies."""),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("GPL-2.0", _GNU_TEXT.format("GENERAL PUBLIC LICENSE", "2, June 1991", "1989, 1991")),
    ("GPL-3.0", _GNU_TEXT.format("GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007")),
    ("LGPL-3.0", _GNU_TEXT.format("LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007")),
    ("AGPL-3.0", _GNU_TEXT.format("AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007", "2007")),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
#: Words by which a body is found in a text.
OPENING = 4


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _anchor(text: str) -> str:
    return next((a for a in ("licens", "creative") if a in text.lower()), max(_words(text)[:OPENING], key=len))


#: Every template and body has one of these, and texts without any hold no notice.
ANCHORS = sorted({"licenc", *(_anchor(text) for _, text in TEMPLATES + BODIES)})
#: Least cosine of a notice and its template.
LEAST = 0.6
#: A file whose text is a licence text up to this share of its letters holds the licence of its folder.
WHOLE = 0.8
#: Names of files that do so whatever they say.
LICENCE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"


def _anchored(text: Column) -> Column:
    low = F.lower(text)
    found = low.contains(ANCHORS[0])
    for a in ANCHORS[1:]:
        found |= low.contains(a)
    return found


def _passages(text: Column) -> Column:
    """What stands in ``text`` where a body opens, as many words as the body has."""
    gap, word = r"[^\p{L}\p{N}]++", r"[\p{L}\p{N}]++"
    sizes: dict[tuple[str, ...], set[int]] = {}
    for _, body in BODIES:
        words = _words(body)
        sizes.setdefault(tuple(words[:OPENING]), set()).add(len(words) - OPENING)
    patterns = [f"(?i)({gap.join(opening)}(?:{gap}{word}){{0,{n}}})" for opening, own in sizes.items() for n in sorted(own)]
    return F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(p), 1) for p in patterns]))


def _candidates(text: Column) -> Column:
    """The sentences and longer passages of ``text`` that may be notices, and whether each is a passage."""
    sentences = F.filter(F.split(text, r"\n|(?<=[.;!?])\s+"), _anchored)
    return F.concat(
        F.transform(sentences, lambda s: F.struct(s.alias("notice"), F.lit(False).alias("passage"))),
        F.transform(_passages(text), lambda s: F.struct(s.alias("notice"), F.lit(True).alias("passage"))),
    )


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"), 1)


def _weighted(terms: DataFrame, keys: list[str], idf: DataFrame, unseen: Column) -> DataFrame:
    """TF-IDF weight per key and term, and the squared length of the key's whole vector."""
    counts = terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))
    return counts.join(idf, "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", unseen)).drop("tf", "idf")


def notices(files: DataFrame) -> DataFrame:
    """``notice`` (the distinct text), ``license`` and ``score`` of every sentence or passage that gives a
    licence, and whether it is closest to a ``body`` instead of a sentence."""
    spark = files.sparkSession
    found = files.where(_anchored(F.col("text"))).select(F.inline(_candidates(F.col("text"))))
    # The same notice stands in very many files: it is compared once and weighs by its count.
    # Passages repeat sentences and the text around them, so they don't weigh.
    said = stored(found.groupBy("notice").agg(F.count_if(~F.col("passage")).alias("n")))
    words = said.select("notice", "n", F.explode(_terms(F.col("notice"))).alias("term"))

    known = F.explode(F.array(*[F.struct(F.lit(i).alias("no"), F.lit(k).alias("license"), F.lit(t).alias("text")) for i, (k, t) in enumerate(TEMPLATES + BODIES)]))
    templates = spark.range(1).select(known.alias("t")).select("t.*").select("no", "license", F.explode(_terms(F.col("text"))).alias("term"))

    total = said.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all")).scalar()
    seen = words.where("n > 0").distinct().groupBy("term").agg(F.sum("n").alias("df"))
    unseen = F.log(1.0 + total) + 1
    idf = stored(seen.select("term", (F.log((1.0 + total) / (1 + F.col("df"))) + 1).alias("idf")))
    # Templates are fixed, so their weights are a small table by construction.
    of_template = F.broadcast(_weighted(templates, ["no", "license"], idf, unseen))
    length = of_template.groupBy("no").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("template_length"))
    weights = _weighted(words.select("notice", "term"), ["notice"], idf, unseen)
    own = weights.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    dots = (
        weights.join(of_template.withColumnRenamed("w", "tw"), "term")
        .groupBy("notice", "no", "license")
        .agg(F.sum(F.col("w") * F.col("tw")).alias("dot"))
    )
    scored = dots.join(own, "notice").join(F.broadcast(length), "no")
    score = F.round(F.col("dot") / (F.col("length") * F.col("template_length")), 6)
    best = scored.withColumn("score", score).groupBy("notice").agg(F.min_by(F.struct("license", "score", (F.col("no") >= len(TEMPLATES)).alias("body")), F.struct(-F.col("score"), F.col("license"))).alias("best"))
    return best.select("notice", "best.*").where(F.col("score") >= LEAST)


def scan_licenses(files: DataFrame) -> DataFrame:
    """``files`` (``doc_id``, ``path``, ``text``) to one row each: ``doc_id``, ``path``,
    ``license``, ``score``, and ``folder`` where the licence is inherited from it.

    Null texts hold no notice, a null path lies in the root folder, and files
    without any licence get nulls.  Of several notices in one file the closest
    to its template counts, then the first licence by name.
    """
    slash = F.concat(F.lit("/"), F.regexp_replace(F.coalesce("path", F.lit("")), "^/+", ""))
    rows = files.select("doc_id", "path", "text", F.regexp_extract(slash, "^(.*)/[^/]*$", 1).alias("dir"), F.regexp_extract(slash, "([^/]*)$", 1).alias("name"))
    keys = ["doc_id", "path", "dir", "name"]
    named = stored(notices(rows))
    candidate = F.inline(F.array_distinct(_candidates(F.col("text"))))
    size = F.length(F.trim("text")).alias("size")
    hits = rows.where(_anchored(F.col("text"))).select(*keys, size, candidate).join(named, "notice")
    best = F.min_by(F.struct("license", "score"), F.struct(-F.col("score"), F.col("license"))).alias("best")
    whole = F.max(F.col("passage") & F.col("body") & (F.length("notice") >= WHOLE * F.col("size"))).alias("whole")
    own = stored(hits.groupBy(*keys).agg(best, whole).select(*keys, "whole", "best.*"))

    of_folder = own.where(F.col("whole") | F.col("name").rlike(LICENCE_FILE)).groupBy("dir").agg(best).select(F.col("dir").alias("folder"), "best.*")
    parts = F.split("dir", "/")
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("folder")
    nearest = (
        rows.select("dir").distinct().select("dir", above).join(of_folder, "folder")
        .groupBy("dir").agg(F.max_by(F.struct("folder", "license", "score"), F.length("folder")).alias("near"))
    )
    mine = own.select(*[F.col(k).alias(f"own_{k}") for k in keys], F.struct("license", "score").alias("mine"))
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"own_{k}"))
    return (
        rows.select(*keys).join(mine, same, "left").join(stored(nearest), "dir", "left")
        .select(
            "doc_id",
            "path",
            F.coalesce("mine.license", "near.license").alias("license"),
            F.coalesce("mine.score", "near.score").alias("score"),
            F.when(F.col("mine").isNull(), F.col("near.folder")).alias("folder"),
        )
    )
