"""Finding license notices in texts, with DataFrame and SQL functions only.

Texts and notices are cut into overlapping windows of words, each with one minimum per band over
its five-word shingles. A text window that shares a minimum with a window of a notice makes the
notice a candidate; the share of the notice's shingles that the text holds then decides.

A whole copy of a notice always becomes a candidate: text windows start every `stride` words and
notice windows at every word, and a notice is cut into the longest windows of which one is sure
to lie within a copy and so equals one of its own. Of altered copies, a window with a Jaccard
similarity s to the notice's is missed by all bands with a probability of (1 - s) ** BANDS.

Whole license texts are notices like the short wordings. SPDX lines name their license themselves,
whichever it is, and are read by their form.
"""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
#: (words in a window, words from one text window to the next); the first serves short notices.
WINDOWS = ((5, 1), (40, 10))
#: At a similarity of 0.8, all bands miss with a probability of 3 in a million.
BANDS = 8
PERCENT = 80
#: Notices are compared within every task: their number must stay moderate.
MOST_NOTICES = 2000

#: Slots of the table in which the windows of texts are looked up.
_SLOTS = 1 << 15
_NAME = r"[\w+:()-]+(?:\.[\w+:()-]+)*"
_MORE = r"[ \t]+(?:OR|AND|WITH)[ \t]+"
SPDX = rf"SPDX-License-Identifier:[ \t]*{_NAME}(?:{_MORE}{_NAME})*"

#: The license that each whole text in the folder license_texts stands for, if not its own name.
FAMILIES = {
    "BSD-2-Clause": "BSD", "BSD-3-Clause": "BSD", "GPL-1.0": "GPL", "GPL-2.0": "GPL", "GPL-3.0": "GPL",
    "LGPL-2.0": "LGPL", "LGPL-2.1": "LGPL", "LGPL-3.0": "LGPL",
}

# Wordings that projects and sites use to state their license.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",
    ],
    "GPL": [
        "licensed under the GNU General Public License, version 3",
        "licensed under the GNU General Public License, version 2",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-4.0": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "LGPL": [
        "licensed under the GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL": [
        "licensed under the GNU Affero General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer "
        "all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity "
        "to receive the Corresponding Source of your version",
    ],
    "MPL-2.0": [
        "licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "EPL": [
        "licensed under the Eclipse Public License",
        "made available under the terms of the Eclipse Public License",
        "The accompanying program is provided under the terms of this Eclipse Public License (\"Agreement\"). Any use, reproduction or "
        "distribution of the program constitutes recipient's acceptance of this agreement.",
    ],
    "ISC": ["Licensed under the ISC License", "Released under the ISC License"],
    "CC0-1.0": ["dedicated to the public domain under CC0", "Licensed under CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def license_texts() -> list[tuple[str, str]]:
    """(license, text) of the whole texts that come with the library."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [(FAMILIES.get(file.stem, file.stem), file.read_text("utf-8")) for file in files]


def notices(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """(license, notice) from a dict of wordings by license; by default NOTICES and the whole texts."""
    rows = [(name, text) for name, all_ in (NOTICES if texts is None else texts).items() for text in all_]
    return spark.createDataFrame(rows + (license_texts() if texts is None else []), "license string, notice string")


def _let(value: Column, use) -> Column:
    """use(value), with `value` computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _shingles(text: Column) -> Column:
    """A hash of every five successive words."""
    words = _words(text)
    starts = lambda w: F.filter(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))), lambda i: i + SHINGLE <= F.size(w))
    return _let(words, lambda w: F.transform(starts(w), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])))


def _buckets(shingles: Column, width: int, stride: int) -> Column:
    """Array of (start, bucket) over the windows of `width` words, every `stride` words."""
    size = width - SHINGLE + 1
    starts = F.filter(F.sequence(F.lit(0), F.size(shingles), F.lit(stride)), lambda i: i + size <= F.size(shingles))
    if size == 1:
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.get(shingles, i).alias("bucket")))
    # Every band orders the hashes by other bits.
    orders = [hash_bits(width, band) for band in range(BANDS)]
    minimum = lambda window, order: F.array_min(F.transform(window, lambda x: x.bitwiseXOR(F.lit(order))))
    return F.flatten(F.transform(starts, lambda i: _let(F.slice(shingles, i + 1, size), lambda window: F.array(*[
        F.struct(i.alias("start"), F.xxhash64(F.lit(band), minimum(window, order)).alias("bucket")) for band, order in enumerate(orders)]))))


def hash_bits(*parts: int) -> int:
    """A fixed signed 64-bit number for `parts`."""
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), digest_size=8).digest(), "big", signed=True)


def _spdx_lines(docs: DataFrame, own: list[str], text: Column) -> DataFrame:
    """Rows like those of `find_licenses` for every license that an SPDX line names."""
    lines = docs.select(*own, text.alias("_text"), F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(SPDX), F.lit(0)))).alias("notice"))
    named = F.split(F.regexp_replace("notice", r"^[^:]*:[ \t]*|[()]|[ \t]+WITH[ \t]+[^ \t]+", ""), r"[ \t]+(?:OR|AND)[ \t]+")
    exactly = F.concat(F.lit(r"\Q"), "notice", F.lit(rf"\E(?![\w+:()-]|\.[\w+:()-]|{_MORE}{_NAME})"))
    before = F.left("_text", F.regexp_instr("_text", exactly) - 1)
    return lines.select(*own, F.explode(F.array_distinct(named)).alias("license"), "notice", F.lit(1.0).alias("containment"), F.size(_words(before)).alias("first_word"))


def find_licenses(docs: DataFrame, wordings: DataFrame, text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The other columns of `docs` with license, notice, containment and first_word, one row per
    notice found.

    A notice is found in a text that has at least `percent` per cent of its shingles; first_word
    is where the first window like it starts. An SPDX line is a notice of each license it names,
    listed in `wordings` or not. `wordings` has license and notice, at most
    MOST_NOTICES rows; notices under five words and NULLs find nothing. Texts without a notice,
    NULL and empty ones among them, have no row; repeated rows have theirs each. Columns of
    `docs` named like an output column are replaced.

    Texts are judged where they are read; only the notices are copied to all tasks.
    """
    if wordings.count() > MOST_NOTICES:
        raise ValueError(f"more than {MOST_NOTICES} notices")
    own = [f"`{c}`" for c in docs.columns if c not in (text, "license", "notice", "containment", "first_word")]
    # Outer generators, of one value each where nothing is listed: the optimizer can't repeat what is
    # below them in filters, for every window anew.
    known = wordings.select("license", "notice", F.explode_outer(F.array(_shingles(F.col("notice")))).alias("_shingles")).where(F.size("_shingles") > 0)
    cut = _buckets(F.col("_shingles"), WINDOWS[0][0], 1)["bucket"]
    for width, stride in WINDOWS[1:]:
        cut = F.when(F.size("_shingles") + SHINGLE - 1 >= width + stride - 1, _buckets(F.col("_shingles"), width, 1)["bucket"]).otherwise(cut)
    known = known.select("license", "notice", F.xxhash64("license", "notice").alias("_id"), F.array_distinct("_shingles").alias("_own"), F.array_distinct(cut).alias("_all"))
    # Bounded by MOST_NOTICES. As a constant in the plan, the table is looked up without a join.
    slots: list[list[dict]] = [[] for _ in range(_SLOTS)]
    for bucket, ids in known.select("_id", F.explode_outer("_all").alias("_bucket")).groupBy("_bucket").agg(F.collect_set("_id")).collect():
        slots[bucket % _SLOTS].append({"bucket": bucket, "ids": ids})
    table = F.from_json(F.lit(json.dumps(slots)), "array<array<struct<bucket:bigint,ids:array<bigint>>>>")
    slot = lambda x: F.get(table, F.pmod(x["bucket"], F.lit(_SLOTS)).cast("int"))

    def near(shingles: Column) -> Column:
        """Array of (start, id) of the text windows like one of a notice."""
        met = F.filter(F.concat(*[_buckets(shingles, *window) for window in WINDOWS]), lambda x: F.array_contains(slot(x)["bucket"], x["bucket"]))
        ids = lambda x: F.flatten(F.filter(slot(x), lambda entry: entry["bucket"] == x["bucket"])["ids"])
        return F.flatten(F.transform(met, lambda x: F.transform(ids(x), lambda i: F.struct(x["start"].alias("start"), i.alias("id")))))

    both = F.transform(F.array(_shingles(F.col(f"`{text}`"))), lambda h: F.struct(h.alias("shingles"), near(h).alias("near")))
    read = docs.select(*own, F.explode_outer(both).alias("_read"))
    met = read.select(*own, "_read", F.explode_outer(F.array_distinct("_read.near.id")).alias("_id")).join(F.broadcast(known.drop("_all")), "_id")
    common = F.size(F.array_intersect("_own", "_read.shingles"))
    starts = F.transform(F.filter("_read.near", lambda x: x["id"] == F.col("_id")), lambda x: x["start"])
    found = met.where(100 * common >= percent * F.size("_own")).select(
        *own, "license", "notice", (common / F.size("_own")).alias("containment"), F.array_min(starts).alias("first_word"))
    return found.unionByName(_spdx_lines(docs, own, F.col(f"`{text}`")))
