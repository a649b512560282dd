"""Licence notices found by the Dice coefficient of word pairs.

A text is one sequence of plain lower-case words, so line breaks and comment
marks don't matter. Its stretches are compared with the notices in ``NOTICES``
and the full texts in ``licences/``. Two texts with ``a`` and ``b`` distinct
word pairs, ``c`` of them shared, have the coefficient ``2c / (a + b)``. That
cannot reach a threshold ``t`` unless ``c`` is at least ``b t / (2 - t)`` and
``a`` at most ``b (2 - t) / t``, so only stretches of about a notice's own
length that share many of its pairs are compared.

All steps are Spark SQL expressions on the row itself: nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.text import column

LEAST_LIKENESS = 0.8
SLOTS = 1 << 13
FOUND = "array<struct<line:int,licence:string,likeness:double>>"

# Usual notices of public licences, one entry for each sentence or paragraph by
# which a text states its licence.
NOTICES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
            " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
            " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
            " furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file"
                   " except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
            " fee is hereby granted, provided that the above copyright notice and this permission notice"
            " appear in all copies."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            " General Public License as published by the Free Software Foundation, either version 3 of the"
            " License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def full_texts() -> list[tuple[str, str]]:
    """Licence and text of the full licence texts in ``licences/``."""
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("voltlake.llm").joinpath("licences").iterdir())


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _hashes(df: DataFrame, pairs: list[tuple[str, str]]) -> dict[tuple[str, str], int]:
    """Spark's hash of each pair of words."""
    text = F.split(F.lit("\n".join(" ".join(pair) for pair in pairs)), "\n")
    hashed = F.transform(text, lambda pair: F.xxhash64(F.split_part(pair, F.lit(" "), F.lit(1)), F.split_part(pair, F.lit(" "), F.lit(2))))
    return dict(zip(pairs, df.sparkSession.range(1).select(hashed).first()[0]))


def _array(values, kind: str) -> str:
    """An array constant. Spark reads one long string much faster than a list of many numbers."""
    return f"cast(split('{';'.join(map(str, values))}', ';') as array<{kind}>)"


def _steps(steps: list[tuple[str, str]], result: str) -> str:
    """``result``, in which each step's name stands for its value, worked out once for each row.

    Spark would put a column used inside a lambda function in its place there
    and work it out again for every element.
    """
    for name, value in reversed(steps):
        result = f"element_at(transform(array({value}), {name} -> {result}), 1)"
    return result


PAIRS = "zip_with(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1), (a, b) -> xxhash64(a, b))"
# Looks each pair up among those with the same last bits: ``table`` is ordered by them, ``starts`` has their places.
HITS = """
transform(filter(transform(pairs, (p, i) -> if({starts}[p & {mask}] = {starts}[(p & {mask}) + 1], null, struct(
    p as pair, i as at, {starts}[p & {mask}] - 1 + cast(nullif(array_position(slice({table},
        {starts}[p & {mask}] + 1, {starts}[(p & {mask}) + 1] - {starts}[p & {mask}]), p), 0) as int) as place))),
x -> x.place is not null), x -> struct(x.pair, x.at, {held_by}[x.place] as held_by))
"""
OWN = "transform({marks}, mark -> filter(hits, x -> contains(x.held_by, mark)))"
# Of the shared pairs ``own`` of notice ``k``, each stretch from the first pair of an unbroken run to the last of one.
# A stretch that began or ended inside a run would be no more alike.
STRETCHES = """
flatten(transform(own, (o, k) -> if(size(array_distinct(o.pair)) < {least}[k], array(), filter(transform(
    filter(sequence(0, size(o) - {least}[k]), i ->
        (i = 0 or o[greatest(i - 1, 0)].at < o[i].at - 1) and o[i + {least}[k] - 1].at - o[i].at < {longest}[k]),
    i -> array_min(transform(
        filter(sequence(i + {least}[k] - 1, least(size(o) - 1, i + {longest}[k])), j ->
            o[j].at - o[i].at < {longest}[k] and (j = size(o) - 1 or o[least(j + 1, size(o) - 1)].at > o[j].at + 1)),
        j -> named_struct(
            'unlike', -2D * size(array_distinct(slice(o.pair, i + 1, j - i + 1)))
                / ({n_pairs}[k] + size(array_distinct(slice(pairs, o[i].at + 1, o[j].at - o[i].at + 1)))),
            'end', o[j].at, 'start', o[i].at, 'shared', size(array_distinct(slice(o.pair, i + 1, j - i + 1))), 'k', k)))
), x -> x.unlike <= -{least_likeness}D))))
"""
# Where stretches overlap, the one that shares most pairs with its notice stays.
APART = """
array_sort(aggregate(
    array_sort(transform(stretches, x -> struct(-x.shared as fewer, x.unlike, {licences}[x.k] as licence, x.start, x.end))),
    cast(array() as array<struct<start:int,end:int,licence:string,likeness:double>>),
    (kept, x) -> if(exists(kept, y -> x.start <= y.end and y.start <= x.end), kept,
        concat(kept, array(struct(x.start, x.end, x.licence, -x.unlike as likeness))))))
"""


def find_notices(
    df: DataFrame,
    text_col: str = "text",
    notices: list[tuple[str, str]] | None = None,
    least_likeness: float = LEAST_LIKENESS,
    out_col: str = "notices",
) -> DataFrame:
    """Add ``out_col``: for each licence notice in the text, the line it begins in, its licence and likeness.

    Lines count from 1. A notice may be part of a line or run over several.
    Where notices overlap, the one that shares most word pairs with the text
    counts, then the most alike, then the first by name. Null and empty texts
    have no notices. ``notices`` takes pairs of licence and text with at least
    two words, in place of ``NOTICES`` and the full texts. An existing
    ``out_col`` is replaced.
    """
    spread = (2 - least_likeness) / least_likeness
    known = []
    for licence, text in [*NOTICES, *full_texts()] if notices is None else notices:
        words = _plain_words(text)
        known.append((licence, len(words) - 1, sorted(set(zip(words, words[1:])))))
    if not known:
        return df.withColumn(out_col, F.array().cast(FOUND))
    hashes = _hashes(df, sorted({pair for _, _, pairs in known for pair in pairs}))
    least = [math.ceil(len(pairs) / spread - 1e-9) for _, _, pairs in known]
    holders: dict[int, str] = {}
    for k, (_, _, pairs) in enumerate(known):
        for pair in pairs:
            holders[hashes[pair]] = holders.get(hashes[pair], ",") + f"{k},"
    table = sorted(holders, key=lambda p: p & SLOTS - 1)
    starts = [bisect_left(table, slot, key=lambda p: p & SLOTS - 1) for slot in range(SLOTS + 1)]
    constants = {
        "least": (least, "int"), "longest": ([math.floor(n * spread + 1e-9) for _, n, _ in known], "int"),
        "n_pairs": ([len(pairs) for _, _, pairs in known], "int"), "licences": ([licence for licence, _, _ in known], "string"),
        "marks": ([f",{k}," for k in range(len(known))], "string"),
        "starts": (starts, "int"), "table": (table, "bigint"), "held_by": (map(holders.get, table), "string"),
    }
    filled = {name: _array(*of) for name, of in constants.items()} | {"mask": SLOTS - 1, "least_likeness": least_likeness}

    others = [c for c in df.columns if c != out_col]
    between = r"[^\p{L}\p{N}]+"
    rows = df.select(F.struct(*[column(c) for c in others]).alias("of"), F.coalesce(column(text_col), F.lit("")).alias("text"))
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), between, " ")), " ")
    apart = rows.withColumn("words", words).withColumn("apart", F.expr(_steps([
        ("words", "words"), ("pairs", PAIRS), ("hits", HITS), ("own", OWN), ("stretches", STRETCHES),
    ], APART).format(**filled)))
    # The line of each word, for texts with notices only.
    line_of = F.flatten(F.transform(F.split(F.lower("text"), "\n"), lambda line, k: F.array_repeat(
        (k + 1).cast("int"), F.size(F.filter(F.split(line, between), lambda word: word != "")),
    )))
    placed = apart.withColumn("line_of", F.when(F.size("apart") > 0, line_of))
    shown = _steps([("lines", "line_of")], "transform(apart, x -> struct(lines[x.start] as line, x.licence, x.likeness))")
    return placed.select(*[F.col("of").getField(c).alias(c) for c in others], F.expr(shown).cast(FOUND).alias(out_col))
