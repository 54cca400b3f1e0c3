"""License notices in texts: MinHash bands over text windows, then exact shingle containment.

Templates and texts become sequences of five-word shingles, in lower case without
punctuation.  Windows as wide as the templates (at most ``WIDEST`` words) slide over
both.  Two windows share a band when they agree in one minimum; with ``BANDS`` bands of one
minimum, windows of similarity 0.8 miss each other with probability 3e-6.
Each retrieved template is laid over the text at the place the windows give, and counts if the text there
holds at least ``CONTAINED`` of its shingles.

All steps are SQL expressions.  Texts that can't hold any template are passed over first: a
match must hold one of the words that stand in more than the share of shingles a match may
lack.  Null, empty and shorter texts hold no notice.  Rows that share an id are searched together.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialkit.llm.tables import Workspace

SHINGLE = 5
WIDEST = 32
BANDS = 8
CONTAINED = 0.8
#: Shingles whose windows one task hashes.
TASK_SHINGLES = 200_000

#: Notices and the operative paragraphs of common public licenses.
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0": """you may not use this file except in compliance with the License. You may obtain a copy of the
License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied.""",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation""",
    "LGPL": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
your option) any later version.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.""",
    "BSD-3-Clause": """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
distribute, execute, and transmit the Software, and to prepare derivative works of the Software""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/ SPDX-License-Identifier: EPL-2.0""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")


def _from_one(n: Column, step: int = 1) -> Column:
    """1, 1 + step, ... up to ``n``; empty below 1."""
    return F.when(n >= 1, F.sequence(F.lit(1), n, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _shingles(words: str) -> Column:
    return F.transform(_from_one(F.size(words) - SHINGLE + 1),
                       lambda i: F.xxhash64(*[F.get(words, i + k - 1) for k in range(SHINGLE)]))


def _window_keys(texts: DataFrame, widths: list[int], most_steps: int) -> DataFrame:
    """row, at, key: every band of the windows of ``widths`` words, which start ``width / most_steps`` words apart.

    ``least<n>`` holds the least of ``n`` shingles from every place on.  Two of these give the least of any window.
    """
    seeds = F.explode(F.array(*[F.xxhash64(F.lit(f"band {b}")) for b in range(BANDS)])).alias("seed")
    bands = texts.select("row", "shingles", seeds).select(
        "row", "seed", F.transform("shingles", lambda s: s.bitwiseXOR(F.col("seed"))).alias("least1"))

    def least(n: int, at: Column, apart: int) -> Column:
        return F.least(F.get(f"least{n}", at - 1), F.get(f"least{n}", at - 1 + apart))

    n = 1
    while 2 * n <= max(widths) - SHINGLE + 1:
        starts = _from_one(F.size(f"least{n}") - n)
        bands, n = bands.withColumn(f"least{2 * n}", F.transform(starts, lambda at: least(n, at, n))), 2 * n

    def windows(width: int) -> Column:
        size = width - SHINGLE + 1
        n = 1 << (size.bit_length() - 1)
        return F.transform(_from_one(F.size("least1") - size + 1, max(1, width // most_steps)), lambda at: F.struct(
            at.alias("at"), F.xxhash64(F.lit(width), "seed", least(n, at, size - n)).alias("key")))

    return (bands.select("row", F.explode(F.concat(*[windows(w) for w in widths])).alias("window"))
            .select("row", "window.at", "window.key"))


def telling_words(templates: dict[str, str]) -> list[str]:
    """Words of which any text that holds ``CONTAINED`` of a template has at least one."""
    chosen: set[str] = set()
    for text in templates.values():
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        shingles = {tuple(words[i: i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}
        missed = lambda: [s for s in shingles if not chosen & set(s)]
        while len(missed()) >= CONTAINED * len(shingles):
            chosen.add(max({w for s in missed() for w in s}, key=lambda w: (w.startswith("licen"), len(w), w)))
    return sorted(w for w in chosen if not any(other in w for other in chosen - {w}))


def _shingled(texts: DataFrame, work: Workspace) -> DataFrame:
    """row, id, n (words) and shingles; written, so that no later expression computes them again."""
    words = work.keep(texts.select(F.monotonically_increasing_id().alias("row"), "id", _words(F.col("text")).alias("words")))
    return work.keep(words.select("row", "id", F.size("words").alias("n"), _shingles("words").alias("shingles")))


def find_licenses(docs: DataFrame, work: Workspace, templates: dict[str, str] | None = None) -> DataFrame:
    """doc_id, license, start_word (from 0), containment: each license's best place in each document that has it.

    Templates need at least five words.
    """
    spark, templates = docs.sparkSession, templates or TEMPLATES
    known = _shingled(spark.createDataFrame(list(templates.items()), "id string, text string"), work)
    lengths = {r.n for r in known.select("n").collect()}
    if min(lengths) < SHINGLE:
        raise ValueError(f"a template has fewer than {SHINGLE} words")
    widths = sorted({min(n, WIDEST) for n in lengths})
    index = work.keep(_window_keys(known, widths, max(widths)).select(
        F.col("row").alias("template"), F.col("at").alias("offset"), "key").dropDuplicates(["template", "key"]))
    wanted = known.select(F.col("row").alias("template"), F.col("id").alias("license"), F.col("shingles").alias("wanted"))

    # As the only item of an array, the lower-case text is made once for all words.
    words = telling_words(templates)
    possible = F.exists(F.array(F.lower("text")), lambda text: reduce(lambda a, b: a | b, [text.contains(w) for w in words]))
    texts = _shingled(docs.where(possible).select(F.col("doc_id").cast("bigint").alias("id"), "text"), work)
    # Hashing windows costs far more than reading shingles, so tasks are sized by it.
    tasks = texts.agg(F.sum(F.size("shingles"))).first()[0] or 0
    spread = texts.repartition(tasks // TASK_SHINGLES + 1, "row")
    # Few windows meet a template's; only they are brought together with the texts again.
    places = (_window_keys(spread, widths, 8)
              .join(F.broadcast(index), "key")
              .select("row", "template", F.greatest(F.lit(1), F.col("at") - F.col("offset") + 1).alias("start")).distinct())
    there = F.slice("shingles", F.col("start"), F.size("wanted"))
    share = F.size(F.array_intersect(there, "wanted")) / F.size(F.array_distinct("wanted"))
    return (texts.join(places, "row").join(F.broadcast(wanted), "template")
            .select("id", "license", "start", share.alias("containment")).where(F.col("containment") >= CONTAINED)
            .groupBy(F.col("id").alias("doc_id"), "license").agg(F.max(F.struct("containment", -F.col("start"))).alias("best"))
            .select("doc_id", "license", (-F.col("best.col2") - 1).alias("start_word"), "best.containment"))
