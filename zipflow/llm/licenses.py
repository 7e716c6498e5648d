"""Find license notices in texts.

Texts and known notices are cut into overlapping windows of five words.  The
minima of four hash functions over a window's words, in two bands of two, are
looked up among those of the notices.  (The largest value of a hash function is
the minimum of the reversed one, so two functions give four.)  A notice counts as found when at least
``least`` of its five-word shingles stand in the text, so some window is intact;
an intact window has the same minima in every band and is always retrieved.

Everything happens within the row: nothing is shuffled, and a text's length
bounds its work.

Defined results: null and empty texts, and texts under five words, hold no
notice; ties are listed by name; repeated rows give repeated rows; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zipflow.llm.expressions import let, whole_text

#: Short public notices by SPDX name; several wordings of a license are separate entries.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "it under the terms of the GNU General Public License as published by the Free Software "
                         "Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "it under the terms of the GNU General Public License as published by the Free Software "
                         "Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
)
WORDS = 5
#: Turns one hash function into a second one with another order.
MASK = 0x1F83D9ABFB41BD6B


def plain_words(text: Column) -> Column:
    """Hashes of the lower-cased runs of a-z and digits."""
    found = F.split(F.lower(text), "[^a-z0-9]+", -1)
    return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w))


def _windows(hashes: Column, value: Callable[[Column], Column]) -> Column:
    """``value`` of each window of five words."""
    return let(hashes, lambda h: F.when(F.size(h) >= WORDS, F.transform(
        F.sequence(F.lit(1), F.size(h) - WORDS + 1), lambda i: value(F.slice(h, i, WORDS))))
        .otherwise(F.array().cast("array<bigint>")))


def shingles(hashes: Column) -> Column:
    """A hash of each window's word sequence."""
    return _windows(hashes, lambda w: F.xxhash64(w))


def bands(hashes: Column) -> tuple[Column, Column]:
    """The keys of each window in both bands."""
    def key(w: Column) -> Column:
        return F.xxhash64(F.array_min(w), F.array_max(w))

    return _windows(hashes, key), _windows(F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(MASK))), key)


def known_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> list[Row]:
    """``name, shingles, low, high`` of each notice, computed by the same expressions as those of texts."""
    rows = docs.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(notices)], "i int, name string, text string")
    hashed = rows.select("i", "name", plain_words(F.col("text")).alias("h"))
    low, high = bands(F.col("h"))
    return hashed.select("i", "name", shingles(F.col("h")).alias("shingles"), low.alias("low"), high.alias("high")) \
        .where(F.size("shingles") > 0).orderBy("i").collect()


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.8,
                  notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``doc_id`` and ``licenses``: the names and highest shares of the notices in each text, by name."""
    known = known_notices(docs, notices)

    def longs(*values) -> Column:
        return F.array(*[F.lit(v) for v in sorted(set().union(*values))]).cast("array<bigint>")

    def search(hashes: Column) -> Column:
        low, high = bands(hashes)
        none = F.array().cast("array<struct<name:string,share:double>>")

        def retrieve(keys: Column) -> Column:
            candidate = [F.arrays_overlap(keys["low"], longs(n["low"])) | F.arrays_overlap(keys["high"], longs(n["high"]))
                         for n in known]
            verified = let(shingles(hashes), lambda found: F.array(*[F.when(c, F.struct(
                F.lit(n["name"]).alias("name"), (F.size(F.array_intersect(found, longs(n["shingles"])))
                                                 / len(set(n["shingles"]))).alias("share"))) for c, n in zip(candidate, known)]))
            near = (F.arrays_overlap(keys["low"], longs(*[n["low"] for n in known]))
                    | F.arrays_overlap(keys["high"], longs(*[n["high"] for n in known])))
            return F.when(near, F.filter(verified, lambda x: F.coalesce(x["share"] >= least, F.lit(False)))).otherwise(none)

        return let(F.struct(low.alias("low"), high.alias("high")), retrieve)

    best = F.transform(F.array_distinct(F.col("found.name")), lambda name: F.struct(name.alias("name"), F.array_max(
        F.transform(F.filter("found", lambda x: x["name"] == name), lambda x: x["share"])).alias("share")))
    return docs.select(F.col(doc_id).alias("doc_id"), let(plain_words(whole_text(F.col(text))), search).alias("found")).select(
        "doc_id", F.array_sort(best).alias("licenses"))
