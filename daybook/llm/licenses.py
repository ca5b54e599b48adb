"""Find licence statements by how many word pairs they share with known ones.

A text is normalised to words, and each run of words as long as a licence
template is compared with it by the Dice coefficient of their word bigrams, so
statements are found wherever they stand: in a longer line, across lines, or
in a comment. Two sets reach a given coefficient only if their sizes are near
enough and most of the template's bigrams are there. So one of a few bigrams of
each template must occur, and only runs around such places are compared: none
in most texts. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.exprs import let

LEAST_DICE = 0.8

#: Licences that source files name in one line.
SPDX = (
    "MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only",
    "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only",
    "AGPL-3.0-or-later", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "Unlicense",
)

#: Licence names and the statements that announce them. A licence's full text is known by a passage that only it has.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION",
    ),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("Proprietary", "All rights reserved."),
    *((name, f"SPDX-License-Identifier: {name}") for name in SPDX),
)


def _bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _needed(pairs: set[str], reach: float) -> list[str]:
    """Bigrams of which one at least is in any run near enough: as many as may be missing, and one more.

    Any would do; long ones are taken, as they are rarer in other texts.
    """
    missing = len(pairs) - math.ceil(reach * len(pairs) - 1e-9)
    return sorted(pairs, key=lambda p: (-len(p), p))[: missing + 1]


def words_of(text: Column) -> Column:
    """Letters and digits in lower case, as an array of words."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least: float = LEAST_DICE,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``licenses`` (sorted names) and ``statements``.

    A statement is a run of as many words as a template has (a shorter text is
    one run) whose coefficient with it is ``least`` or more. Of runs that
    overlap the most similar one is reported, then the longest, the first, and
    the first by name. Statements have the licence, the coefficient and the
    words found, in text order. Templates of one word never match. Null and
    empty texts have no statements. Other columns of ``docs`` are not read. An
    empty table gives an empty result.
    """
    known = [(name, pairs) for name, text in templates if (pairs := _bigrams(text))]
    reach = least / (2 - least)  # the smaller set's least share of the larger, and the common part's of either
    needed = [_needed(set(pairs), reach) for _, pairs in known]
    table = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"), F.lit(len(pairs)).alias("length"), F.lit(len(set(pairs))).alias("n"),
                F.array(*map(F.lit, sorted(set(pairs)))).alias("pairs"), F.array(*map(F.lit, keys)).alias("needed"),
            )
            for (name, pairs), keys in zip(known, needed, strict=True)
        ]
    )
    signs = sorted({key for keys in needed for key in keys})
    first_words = sorted({key.split(" ")[0] for key in signs})

    def pair_at(words: Column, i: Column) -> Column:
        return F.concat_ws(" ", F.get(words, i), F.get(words, i + 1))

    def runs(words: Column, places: Column) -> Column:
        """Runs to compare (number of the template, first word): all that hold one of the template's needed bigrams."""

        def around(i: Column, pair: Column) -> Column:
            def starts(t: Column, number: Column) -> Column:
                last = F.greatest(F.size(words) - 1 - t["length"], F.lit(0))
                low, high = F.least(F.greatest(i - t["length"] + 1, F.lit(0)), last), F.least(i, last)
                here = F.transform(F.sequence(low, high), lambda s: F.struct(number.alias("t"), s.alias("start")))
                return F.when(F.array_contains(t["needed"], pair), here)

            return F.flatten(F.array_compact(F.transform(table, starts)))

        return F.array_distinct(F.flatten(F.transform(places, lambda i: let(pair_at(words, i), lambda pair: around(i, pair)))))

    def rated(words: Column, run: Column) -> Column:
        """The run as (minus the coefficient, minus its length, first word, name), or null."""

        def of(t: Column) -> Column:
            last = F.least(run["start"] + t["length"], F.size(words) - 1) - 1
            own = F.array_distinct(F.transform(F.sequence(run["start"], last), lambda i: pair_at(words, i)))

            def dice(own: Column) -> Column:
                common = F.when(F.size(own) >= F.lit(reach) * t["n"], F.size(F.array_intersect(t["pairs"], own)))
                return F.struct(
                    (common * -2.0 / (t["n"] + F.size(own))).alias("dice"), (run["start"] - last - 2).alias("size"),
                    run["start"].alias("start"), t["name"].alias("name"),
                )

            return let(own, dice)

        return let(F.get(table, run["t"]), of)

    def apart(found: Column) -> Column:
        """The best of the runs that overlap."""
        end = lambda s: s["start"] - s["size"]
        taken = lambda kept, s: F.exists(kept, lambda k: (k["start"] < end(s)) & (s["start"] < end(k)))
        none = F.filter(found, lambda s: F.lit(False))
        return F.aggregate(found, none, lambda kept, s: F.when(taken(kept, s), kept).otherwise(F.concat(kept, F.array(s))))

    def statements(words: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(words) - 2)
        places = F.filter(numbers, lambda i: F.get(words, i).isin(first_words) & pair_at(words, i).isin(signs))

        def compared(places: Column) -> Column:
            near = F.filter(F.transform(runs(words, places), lambda r: rated(words, r)), lambda s: s["dice"] <= -least)
            statement = lambda s: F.struct(
                s["start"].alias("start"), s["name"].alias("license"), (-s["dice"]).alias("dice"),
                F.array_join(F.slice(words, s["start"] + 1, -s["size"]), " ").alias("words"),
            )
            return F.array_sort(F.transform(let(F.array_sort(near), apart), statement))

        return F.when(F.size(words) >= 2, let(places, lambda p: F.when(F.size(p) > 0, compared(p))))

    found = let(words_of(F.coalesce(F.col(text_col), F.lit(""))), statements)
    shape = "array<struct<license: string, dice: double, words: string>>"
    plain = F.coalesce(F.transform("found", lambda s: s.dropFields("start")), F.array().cast(shape))
    return docs.select(F.col(id_col).alias("id"), found.alias("found")).select(
        F.col("id").alias(id_col),
        F.array_sort(F.array_distinct(F.transform(plain, lambda s: s["license"]))).alias("licenses"),
        plain.alias("statements"),
    )
