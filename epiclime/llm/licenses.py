"""Licence notices in documents, by the Dice coefficient over word bigrams.

A text is cut into sentences and lines. Each is normalised (lower case, words
of letters and digits) and compared with the templates that it shares a telling
phrase with: as a whole, and by every run of words that is as long as the
template and holds such a phrase, since a notice may be part of a longer
sentence. Everything is native expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.llm.common import table

#: Licences that are named in notices: SPDX name, then the names that people write.
NAMES = [
    ("Apache-2.0", ["Apache License 2.0", "Apache License, Version 2.0"]),
    ("MIT", ["MIT License"]),
    ("ISC", ["ISC License"]),
    ("GPL-3.0", ["GNU General Public License v3.0", "GNU General Public License, version 3"]),
    ("GPL-2.0", ["GNU General Public License v2.0", "GNU General Public License, version 2"]),
    ("LGPL-3.0", ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3"]),
    ("LGPL-2.1", ["GNU Lesser General Public License v2.1", "GNU Lesser General Public License, version 2.1"]),
    ("AGPL-3.0", ["GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3"]),
    ("BSD-3-Clause", ["BSD 3-Clause License"]),
    ("BSD-2-Clause", ["BSD 2-Clause License"]),
    ("MPL-2.0", ["Mozilla Public License 2.0"]),
    ("CC-BY-4.0", ["Creative Commons Attribution 4.0 International License"]),
    ("CC-BY-SA-4.0", ["Creative Commons Attribution-ShareAlike 4.0 International License"]),
    ("CC-BY-NC-4.0", ["Creative Commons Attribution-NonCommercial 4.0 International License"]),
    ("CC-BY-NC-SA-4.0", ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"]),
]


def notices(names: list[tuple[str, list[str]]]) -> list[tuple[str, str]]:
    """The usual short notices of each licence, and its name as a line of its own."""
    found = []
    for spdx, written in names:
        found.append((spdx, f"SPDX-License-Identifier: {spdx}"))
        if spdx.startswith("CC-"):
            found.append((spdx, f"Licensed under CC {spdx[3:-4]} 4.0"))
        for name in written:
            found += [(spdx, name), (spdx, f"Licensed under the {name}")]
            # In longer notices, another verb makes little difference.
            found.append((spdx, f"Released under the {name}" if len(name.split()) < 4 else f"This work is licensed under the {name}"))
    return found


#: Notices and opening sentences by which licences are recognised: SPDX name, then text.
TEMPLATES = [
    *notices(NAMES),
    ("Apache-2.0", "Licensed under version 2.0 of the Apache License"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: Least Dice coefficient of a match.
SIMILARITY = 0.8


def _bigrams_in_order(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [" ".join(p) for p in zip(words, words[1:])]


def _bigrams(text: str) -> list[str]:
    return list(dict.fromkeys(_bigrams_in_order(text)))


def telling_phrases(templates: list[tuple[str, str]], similarity: float) -> list[str]:
    """Word pairs of which every text similar enough to a template holds at least one.

    A text with Dice coefficient d to a template of n bigrams shares at least
    n * d / (2 - d) of them, so it can't miss all of any larger remainder.
    Long pairs, which are rare in other texts, are taken first.
    """
    chosen: set[str] = set()
    for _, text in templates:
        pairs = sorted(_bigrams(text), key=lambda p: (p not in chosen, -len(p), p))
        missable = len(pairs) - len(pairs) * similarity / (2 - similarity)
        chosen.update(pairs[: int(missable + 1e-9) + 1])
    return sorted(chosen)


def _phrase_pattern(phrases: list[str]) -> str:
    """One case-insensitive pattern, branching at the first word."""
    after: dict[str, list[str]] = {}
    for first, second in (p.split(" ") for p in phrases):
        after.setdefault(first, []).append(second)
    return r"(?i)\b(?:" + "|".join(rf"{first}[\W_]+(?:{'|'.join(rest)})" for first, rest in sorted(after.items())) + r")\b"


def is_title(template: str) -> bool:
    """True for a template that is only a licence's name."""
    return any(template in written for _, written in NAMES)


def _best_match(name: str, template: str, telling: list[str], similarity: float) -> str:
    """SQL for the place in ``pairs`` that is most like a template, null if none is similar enough.

    ``hits`` holds the places of telling phrases. Start -1 stands for the whole of ``pairs``.
    """
    pairs = _bigrams(template)
    length = len(re.findall(r"[^\W_]+", template)) - 1
    listed = ", ".join(f"'{p}'" for p in pairs)
    own = ", ".join(f"'{p}'" for p in telling if p in pairs)
    # Two sets of sizes a and b can't be similar enough if 2 * min(a, b) < similarity * (a + b).
    most = len(pairs) * (2 - similarity) / similarity + 1e-9
    least = len(pairs) * similarity / (2 - similarity) - 1e-9
    alone = f"if(size(pairs) >= {least} AND size(array_distinct(pairs)) <= {most}, array(-1), array())"
    first, last = f"greatest(0, i - {length - 1})", f"least(i, size(pairs) - {length})"
    # A licence's bare name counts as a line of its own only: elsewhere, a text may merely speak of it.
    starts = "array()" if is_title(template) else f"flatten(transform(own, i -> if({first} <= {last}, sequence({first}, {last}), array())))"
    part = f"array_distinct(if(s < 0, pairs, slice(pairs, greatest(s, 0) + 1, {length})))"
    dice = f"transform(array({part}), w -> 2 * size(array_intersect(w, array({listed}))) / (size(w) + {len(pairs)}))[0]"
    scored = f"array_max(transform(array_distinct(concat({alone}, {starts})), s -> struct({dice} AS similarity, -s AS place)))"
    best = f"transform(filter(array(filter(hits, i -> pairs[i] IN ({own}))), own -> size(own) > 0), own -> {scored})"
    best = f"filter({best}, b -> b IS NOT NULL)"
    found = f"struct(b.similarity AS similarity, '{name}' AS license, greatest(-b.place, 0) AS start, if(b.place > 0, size(pairs), {length}) AS length)"
    return f"transform(filter({best}, b -> b.similarity >= {similarity - 1e-9}), b -> {found})"


def scan_licenses(docs: DataFrame, key: str, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: ``license`` and ``similarity`` of the best notice, and ``n_notices``.

    Equal similarities give the first name in alphabetical order. Documents
    without a notice, null and empty texts included, have null, null and 0.
    """
    telling = telling_phrases(templates, similarity)
    pattern = _phrase_pattern(telling)
    text = F.col("text")
    # Short notices stand on one line; long ones may run over several.
    parts = F.array_distinct(F.concat(F.split(text, r"(?<=[.!?])\s+|[\r\n]+"), F.split(text, r"(?<=[.!?])\s+|\n\s*\n")))
    # For a plain explode, Spark would cut every text into parts to see whether there are any.
    found = docs.select(key, "text").filter(text.rlike(pattern)).select(key, F.explode_outer(parts).alias("part")).filter(F.col("part").rlike(pattern))
    words = F.split(F.trim(F.regexp_replace(F.lower("part"), r"[^\p{L}\p{N}]+", " ")), " ")
    # Each step is a generator of one row, so that the next one doesn't compute it again for every use.
    found = found.select(key, F.explode(F.array(words)).alias("words"))
    pairs = F.expr("zip_with(slice(words, 1, size(words) - 1), slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))")
    found = found.filter(F.size("words") > 1).select(key, F.explode(F.array(pairs)).alias("pairs"))
    listed = ", ".join(f"'{p}'" for p in telling)
    hits = F.expr(f"filter(transform(pairs, (p, i) -> if(p IN ({listed}), i, -1)), i -> i >= 0)")
    found = found.select(key, "pairs", F.explode(F.array(hits)).alias("hits")).filter(F.size("hits") > 0)
    matches = F.concat(*[F.expr(_best_match(name, t, telling, similarity)) for name, t in templates])
    found = found.select(key, "pairs", F.explode(F.array(matches)).alias("matches"))
    # Of matches that overlap, the best one is the notice.
    better = "b.start < a.start + a.length AND a.start < b.start + b.length AND struct(-b.similarity, b.license, b.start, b.length) < struct(-a.similarity, a.license, a.start, a.length)"
    notices = found.select(key, "pairs", F.explode(F.expr(f"filter(matches, a -> NOT exists(matches, b -> {better}))")).alias("a"))
    notices = notices.select(key, "a.similarity", "a.license", F.expr("slice(pairs, a.start + 1, a.length)").alias("notice"))
    best = notices.groupBy(key).agg(
        F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best"), F.count_distinct("notice").alias("n_notices")
    )
    return docs.select(key).join(best, key, "left").select(
        key, F.col("best.license").alias("license"), (-F.col("best.s")).alias("similarity"), F.coalesce("n_notices", F.lit(0)).alias("n_notices")
    )


def document_licenses_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Scan every document for licence notices."""
    return scan_licenses(table(spark, warehouse, "documents").select("doc_id", "text"), "doc_id")
