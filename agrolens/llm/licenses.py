"""License notices in texts, by MinHash retrieval and exact containment.

The text is cut into overlapping windows, sized for the notices: a window is longer than a notice by a quarter, and
the next one starts that quarter further, so some window holds every notice whole. A notice and the window around it
share at least 45 % of their 5-word shingles even if a fifth of the notice's shingles are changed. Each of the bands, 16
in this case, holds the smallest shingle hash under a function of its own and so agrees with that probability; that none does has a
chance below 0.55**16, one in ten thousand. What agrees is verified: the share of the notice's shingles that stand in
the window.

Only windows with a telling word are looked at. The telling words of a notice are chosen so that no window without
one could hold enough of its shingles.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: Of the shingles that tell a notice from a similar one of another license, at least this share must be there.
TELLING_SHARE = 0.5


class Notice(NamedTuple):
    """A license and a text by which it is granted."""

    license: str
    text: str


#: Usual notices of common licenses.
NOTICES = (
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Notice("MIT", "Released under the MIT License"),
    Notice("MIT", "Licensed under the MIT License"),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    Notice("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    Notice("GPL-2.0", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    Notice("GPL-3.0", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    Notice("LGPL-2.1", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    Notice("LGPL-3.0", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    Notice("AGPL-3.0", "redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    Notice("CC-BY-4.0", "Licensed under CC BY 4.0"),
    Notice("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    Notice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    Notice("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Notice("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Notice("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Notice("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def bands_for(containment: float) -> int:
    """How many bands leave a chance of one in ten thousand to miss a notice of which that share is in a window."""
    alike = containment / (1 + 1.25**2 - containment)  # a window is longer than a notice by a quarter, twice at most
    return math.ceil(math.log(1e-4) / math.log(1 - alike))


def _bands(shingles: Column, bands: int) -> Column:
    hashes = F.transform(shingles, lambda x: F.xxhash64(x))
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda band: F.array_min(F.transform(hashes, lambda x: F.xxhash64(x, band))))


def _telling_words(words: list[str], containment: float) -> set[str]:
    """The notice's longest words, as many as it takes for shingles without one not to be enough for a match."""
    shingles = {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        chosen.add(word)
        if sum(chosen.isdisjoint(s) for s in shingles) < containment * len(shingles):
            break
    return chosen


def _size_class(words: int) -> int:
    """The first of 5, 6, 7, 8, 10, 12, 15, ... (each up to a quarter more than the last) with room for the words."""
    size = SHINGLE
    while size < words:
        size = max(size + 1, size * 5 // 4)
    return size


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, containment: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, license, containment) for each license with a notice in a text.

    ``containment`` is the share of the notice's 5-word shingles that stand together in the text; of several
    notices and places, the best counts. Licenses whose notices differ in few words are told by these. Case and punctuation don't matter. Null and empty texts have no notice;
    repeated rows give one result. Works in Spark's own expressions.
    """
    spark, bands = docs.sparkSession, bands_for(containment)
    listed = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
    listed = listed.withColumn("words", _words(F.col("text"))).where(F.size("words") > 0).select("notice", "license", "words").collect()
    if not listed:
        return docs.selectExpr(f"`{key}`", "cast(null as string) license", "cast(null as double) containment").limit(0)
    telling = sorted(set().union(*(_telling_words(n.words, containment) for n in listed)))
    table = spark.createDataFrame([(n.notice, n.license, n.words, _size_class(len(n.words))) for n in listed], "notice int, license string, words array<string>, size int")
    wanted = table.select("notice", "license", "size", _shingles(F.col("words")).alias("wanted"))
    # For each similar notice of another license, the shingles that this one has and that one hasn't.
    other = wanted.select(F.col("license").alias("other"), F.col("wanted").alias("theirs"))
    similar = wanted.join(F.broadcast(other), (F.col("license") != F.col("other")) & F.arrays_overlap("wanted", "theirs"))
    apart = similar.groupBy("notice").agg(F.collect_set(F.array_except("wanted", "theirs")).alias("apart"))
    wanted = wanted.join(apart, "notice", "left").withColumn("apart", F.coalesce("apart", F.array().cast("array<array<string>>")))
    wanted_bands = wanted.select("*", F.posexplode(_bands(F.col("wanted"), bands)).alias("band", "least"))

    lower = F.lower(text)
    some = lower.contains(telling[0])
    for word in telling[1:]:
        some = some | lower.contains(word)
    rows = docs.where(some).select(F.col(key).alias("key"), _words(F.col(text)).alias("words"))
    sizes = sorted({_size_class(len(n.words)) for n in listed})
    steps = F.explode(F.array(*(F.struct(F.lit(s).alias("size"), F.lit(max(1, s // 4)).alias("step")) for s in sizes))).alias("kind")
    places = rows.select("key", "words", steps).select("key", "words", "kind.size", "kind.step", F.explode(F.sequence(F.lit(1), F.size("words"), F.col("kind.step"))).alias("start"))
    windows = places.where("size(words) > 0").select("key", "size", F.slice("words", F.col("start"), F.col("size") + F.col("step")).alias("words"))
    windows = windows.where(F.arrays_overlap("words", F.array(*map(F.lit, telling)))).select("key", "size", _shingles(F.col("words")).alias("shingles"))
    met = windows.select("*", F.posexplode(_bands(F.col("shingles"), bands)).alias("band", "least")).join(F.broadcast(wanted_bands), ["size", "band", "least"])
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    told = F.forall("apart", lambda a: F.size(F.array_intersect(a, F.col("shingles"))) >= TELLING_SHARE * F.size(a))
    return met.where(told).select(F.col("key").alias(key), "license", share.alias("containment")).where(F.col("containment") >= containment).groupBy(key, "license").agg(F.max("containment").alias("containment"))


def license_scan(spark, folder: str) -> DataFrame:
    """The licenses under which documents say they are published."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
