"""License scans: find known license notices anywhere in documents.

Words are letters and digits in lower case. Overlapping windows slide over
each text; a notice always lies whole in one of them. A window's MinHash bands
are the lowest and the highest of its shingles' hashes under several hash
functions. Windows that agree with a notice in any band retrieve it, and its
share of shingles found there is then counted exactly.

A notice counts as held from ``CONTAINED`` of its five-word shingles on. Up
to four shingles that means all of them: the window is as long as the notice,
and equal sets agree in every band. Longer notices share windows with others
of about their length. A window then has a similarity of 0.55 or more with a
whole notice in it, and one of six bands agrees with a probability of over
99 %.

A license may have several wordings; the one found best counts. Where wordings
of two licenses differ in a few words only, such as the version, a window must
also hold some of what sets its license apart from the other. The sentence that
all BSD licenses begin with counts as BSD where nothing tells which one it is.

Everything runs as built-in functions on arrays within a row: nothing is
shuffled.

Defined results for odd input: NULL and empty texts hold no notice; notices of
fewer than five words are one shingle of all their words; repeated rows are
each reported; rows without an id are reported with a NULL id.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import table

SHINGLE = 5
CONTAINED = 0.8
EXACT = 4  # up to so many shingles, a share of CONTAINED means all

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"

# Notices as authors put them into texts, and how the licenses' own texts begin.
NOTICES = {
    "AGPL-3.0": (_GNU.format("Affero General Public License", "3"), "GNU Affero General Public License Version 3, 19", "SPDX-License-Identifier: AGPL-3.0"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
        "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted", "under the BSD License"),
    "BSD-2-Clause": (
        "and/or other materials provided with the distribution. This software is provided by the copyright holders and contributors",
        "under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "BSD-3-Clause": (
        "may be used to endorse or promote products derived from this software without specific prior written permission",
        "under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0", "SPDX-License-Identifier: BSL-1.0"),
    "CC-BY-3.0": ("Licensed under CC BY 3.0", "Creative Commons Attribution 3.0 Unported"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC0-1.0": ("CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
    "EPL-1.0": ("under the terms of the Eclipse Public License v1.0", "Eclipse Public License - v 1.0"),
    "EPL-2.0": ("under the terms of the Eclipse Public License 2.0", "Eclipse Public License - v 2.0", "SPDX-License-Identifier: EPL-2.0"),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2", _GNU.format("General Public License", "2"),
        "GNU General Public License Version 2, June 1991", "SPDX-License-Identifier: GPL-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3", _GNU.format("General Public License", "3"),
        "GNU General Public License Version 3, 29 June", "SPDX-License-Identifier: GPL-3.0",
    ),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "under the ISC License"),
    "LGPL-2.1": (_GNU.format("Lesser General Public License", "2.1"), "GNU Lesser General Public License Version 2.1", "SPDX-License-Identifier: LGPL-2.1"),
    "LGPL-3.0": (_GNU.format("Lesser General Public License", "3"), "GNU Lesser General Public License Version 3, 29", "SPDX-License-Identifier: LGPL-3.0"),
    "MIT": (
        "Released under the MIT License", "under the MIT License", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License", "Mozilla Public License Version 2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"),
    "all-rights-reserved": ("All rights reserved",),
}

# Names for a family of licenses, and the members that are reported in their place where found.
FAMILIES = {"BSD": ("BSD-2-Clause", "BSD-3-Clause")}


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words: Column, length: int) -> Column:
    """Hashes of every ``length`` words in a row."""
    count = F.size(words) - length + 1
    hashed = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, length)))
    return F.when(count > 0, hashed).otherwise(F.array().cast("array<bigint>"))


def window(size: int) -> tuple[int, int]:
    """Length of the windows for notices of up to ``size`` shingles, and the step from one to the next."""
    step = 1 if size <= EXACT else size // 2
    return size + step - 1, step


def functions(hashes: Column) -> list[Column]:
    """The shingles' hashes under each hash function."""
    return [hashes, *[F.transform(hashes, lambda h: F.xxhash64(h, h)), F.transform(hashes, lambda h: F.xxhash64(h, h, h))]]


def bands(hashed: list[Column], size: int) -> list[Column]:
    """The bands of every window, as one array each.

    ``hashed`` must be columns, not expressions: each window refers to them anew.
    """
    width, step = window(size)
    if size == 1:
        return hashed[:1]

    def over(hashes: Column, pick) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(step))
        return F.transform(starts, lambda i: pick(F.slice(hashes, i, width)))

    if size <= EXACT:
        return [over(hashed[0], F.array_min)]
    return [over(hashes, pick) for hashes in hashed for pick in (F.array_min, F.array_max)]


def classes(sizes: set[int]) -> dict[int, int]:
    """The window class of each notice size: the largest size in it, under 1.3 times the smallest."""
    found, top = {}, 0
    for size in sorted(sizes, reverse=True):
        if size <= EXACT or size * 1.3 <= top or not top:
            top = size
        found[size] = top
    return found


def scan(documents: DataFrame, notices: dict[str, str | tuple[str, ...]] = NOTICES) -> DataFrame:
    """doc_id, license, share and window for every notice held in a document.

    ``share`` is the part of the notice's shingles found, ``window`` the word
    at which the window that holds them begins.
    """
    spark = documents.sparkSession
    wordings = [(name, text) for name, given in notices.items() for text in ([given] if isinstance(given, str) else given)]
    texts = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wordings)], "wording int, text string")
    # The notices' shingles and bands come from the same expressions as the documents'.
    known = {}
    split = texts.select("wording", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(SHINGLE))
    for name, n, hashes in split.select("wording", length, shingles(F.col("words"), length)).collect():
        known[name] = n, hashes
    group = {n: classes({len(h) for m, h in known.values() if m == n}) for n in {m for m, _ in known.values()}}
    keys = {}
    for n, size in {(n, group[n][len(hashes)]) for n, hashes in known.values()}:
        own = [(name, hashes) for name, (m, hashes) in known.items() if m == n and group[n][len(hashes)] == size]
        rows = spark.createDataFrame(own, "wording int, h array<bigint>")
        rows = rows.select("wording", *[f.alias(f"h{i}") for i, f in enumerate(functions(F.col("h")))])
        for name, *found in rows.select("wording", *[F.get(b, F.lit(0)) for b in bands(list(map(F.col, rows.columns[1:])), size)]).collect():
            keys[name] = n, size, found

    def apart(name: int) -> list[list[int]]:
        """For each near copy among other licenses' wordings, the shingles that only ``name`` has."""
        own = set(known[name][1])
        others = [set(h) for other, (_, h) in known.items() if wordings[other][0] != wordings[name][0]]
        return [sorted(own - h) for h in others if CONTAINED <= len(own & h) / len(own) < 1]

    df = documents.select("doc_id", words(F.coalesce("text", F.lit(""))).alias("words"))
    # A text without a single shingle of any notice holds none. Exploding an array
    # of one keeps the optimizer from working the shingles out twice for the filter.
    df = df.select("doc_id", F.explode(F.array(F.struct(*[shingles(F.col("words"), n).alias(f"h{n}") for n in sorted(group)]))).alias("h"))
    some = [
        F.arrays_overlap(f"h.h{n}", F.array(*[F.lit(h) for m, hashes in known.values() if m == n for h in dict.fromkeys(hashes)])) for n in group
    ]
    df = df.where(reduce(lambda a, b: a | b, some)).select("doc_id", "h.*")
    kinds = sorted({(length, size) for length, size, _ in keys.values()})
    hashed = {n: [f"h{n}", f"h{n}_1", f"h{n}_2"] if max(group[n]) > EXACT else [f"h{n}"] for n in group}
    df = df.select("doc_id", *[f.alias(c) for n, names in hashed.items() for f, c in zip(functions(F.col(f"h{n}")), names)])
    banded = {(n, size): F.array(*bands(list(map(F.col, hashed[n])), size)) for n, size in kinds}
    df = df.select("*", *[column.alias(f"bands{n}_{size}") for (n, size), column in banded.items()])

    def held(name: int) -> Column:
        """The best window that the bands of wording ``name`` retrieve, as (share, -place), or NULL."""
        length, size, own = keys[name]
        width, step = window(size)
        wanted = F.array(*map(F.lit, dict.fromkeys(known[name][1])))
        distinct = len(set(known[name][1]))
        differing = [F.array(*map(F.lit, only)) for only in apart(name)]

        def retrieved(band: Column, key: int) -> Column:
            places = F.filter(F.transform(band, lambda b, at: F.when(b == key, at * step)), lambda at: at.isNotNull())
            if differing:
                places = F.filter(places, lambda at: reduce(and_, [F.arrays_overlap(F.slice(f"h{length}", at + 1, width), some) for some in differing]))
            shares = F.transform(places, lambda at: F.struct(
                (F.size(F.array_intersect(F.slice(f"h{length}", at + 1, width), wanted)) / distinct).alias("share"), (-at).alias("place")
            ))
            return F.when(F.array_contains(band, F.lit(key)), F.array_max(shares))

        found = [retrieved(F.get(f"bands{length}_{size}", F.lit(i)), key) for i, key in enumerate(own)]
        return F.greatest(*found) if len(found) > 1 else found[0]

    def best(license: str) -> Column:
        found = [held(i) for i in sorted(keys) if wordings[i][0] == license]
        return F.greatest(*found) if len(found) > 1 else found[0]

    licenses = sorted({wordings[i][0] for i in keys})

    def reported(license: str) -> Column:
        found = best(license)
        for member in set(FAMILIES.get(license, ())) & set(licenses):
            found = F.when(F.coalesce(best(member)["share"], F.lit(0.0)) < CONTAINED, found)
        return F.struct(F.lit(license).alias("license"), found.alias("best"))

    return (
        df.select("doc_id", F.explode(F.array(*map(reported, licenses))).alias("n"))
        .where(F.col("n.best.share") >= CONTAINED)
        .select("doc_id", "n.license", F.col("n.best.share").alias("share"), (-F.col("n.best.place")).cast("long").alias("window"))
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents of ``folder``."""
    return scan(table(spark, folder, "documents"))
