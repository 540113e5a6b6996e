"""Find licence notices in text by their likeness to licence templates.

Templates are short notices, the standard headers of source files and full
licence texts. Texts and templates are taken as pairs of neighbouring words,
whatever lines they are on. The stretches of a text that are richest in a
template's pairs are found in one pass and then compared with the template by
the Dice coefficient. Two sets can only be as alike as their sizes allow, so a
text is searched only for templates of which it holds enough pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.text import let, unused

MIN_DICE = 0.8
#: Full licence texts, each in a file with its SPDX identifier as name.
TEXTS = Path(__file__).with_name("license_texts")
#: Numbers of 64 bits in the table that most pairs of ordinary text are not in.
TABLE = 8192

#: Notices that authors put into their works, by SPDX identifier where there is one.
NOTICES = {
    "AGPL-3.0": "This program is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "all-rights-reserved": "All rights reserved.",
}

_GNU = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by "
    "the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version. "
    "This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {2} for more details."
)
#: What the licences ask to be put at the head of source files, and the titles of short ones.
HEADERS = [
    ("AGPL-3.0", _GNU.format("program", ":", "Affero General Public License", ",", "3")),
    ("GPL-2.0", _GNU.format("program", ";", "General Public License", ";", "2")),
    ("GPL-3.0", _GNU.format("program", ":", "General Public License", ",", "3")),
    ("LGPL-2.1", _GNU.format("library", ";", "Lesser General Public License", ";", "2.1")),
    ("LGPL-3.0", _GNU.format("library", ":", "Lesser General Public License", ",", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style"),
    ("MIT", "Permission is hereby granted, free of charge,"),
    ("MIT", "MIT License"),
]


def known_templates() -> list[tuple[str, str]]:
    """(license, text) of all notices, headers and full texts."""
    return [*NOTICES.items(), *HEADERS, *((f.stem, f.read_text(encoding="utf-8")) for f in sorted(TEXTS.glob("*.txt")))]


def words(text: Column) -> Column:
    """The lower-case words of a text; one empty word if it has none."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(text: Column) -> Column:
    """A 64-bit hash for each two neighbouring words, in order."""

    def pairs(w: Column) -> Column:
        after = F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0)))
        return F.transform(after, lambda word, i: F.xxhash64(F.get(w, i), word))

    return let(words(text), pairs)


def _numbers(values: Iterable[int]) -> Column:
    """A constant array, written as one text because thousands of literals are slow to plan."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<bigint>")


def _table(pairs: Iterable[int]) -> Column:
    bits = [0] * TABLE
    for pair in pairs:
        bits[pair % TABLE] |= 1 << (pair // TABLE) % 64
    return _numbers(b - (b >> 63 << 64) for b in bits)


def _stretches(pairs: Column, template: Column, min_dice: float) -> Column:
    """Where ``pairs`` may be like the template, as {begin, end} of the first and last pair.

    A stretch reaches the Dice coefficient d if its pairs are worth d times the
    template's size, those of the template counting 2 - d and others -d. So
    the stretches sought are those of the greatest sum. One ends where a
    template's length is over and its pairs begin to repeat.
    """
    none = F.array().cast("array<struct<begin:int,end:int>>")
    places = F.array_compact(F.transform(pairs, lambda p, i: F.when(F.array_contains(template["pairs"], p), i)))
    whole = lambda s: F.when(
        s["best"] >= min_dice * template["size"] - 1e-6, F.concat(s["out"], F.array(F.struct(s["begin"].alias("begin"), s["end"].alias("end"))))
    ).otherwise(s["out"])

    def step(s: Column, at: Column) -> Column:
        left = s["sum"] - min_dice * (at - s["last"] - 1)
        span = at - s["begin"]
        repeats = F.when(span >= template["length"], F.array_contains(F.slice(pairs, s["begin"] + 1, span), F.get(pairs, at))).otherwise(False)

        def moved(n: Column) -> Column:
            total = F.when(n["fresh"], 0.0).otherwise(n["left"]) + (2 - min_dice)
            more = n["fresh"] | (total > s["best"])
            return F.struct(
                F.when(n["fresh"], at).otherwise(s["begin"]).alias("begin"),
                F.when(more, at).otherwise(s["end"]).alias("end"),
                at.alias("last"),
                total.alias("sum"),
                F.when(more, total).otherwise(s["best"]).alias("best"),
                F.when(n["fresh"], whole(s)).otherwise(s["out"]).alias("out"),
            )

        return let(F.struct(left.alias("left"), ((left <= 0) | repeats).alias("fresh")), moved)

    zero, nothing = F.lit(0), F.lit(0.0)
    start = F.struct(
        zero.alias("begin"), zero.alias("end"), zero.alias("last"), nothing.alias("sum"), nothing.alias("best"), none.alias("out")
    )
    return F.aggregate(places, start, step, whole)


def _line(counts: Column, word: Column) -> Column:
    """{line, first, size}: the line that holds a word, its first word and how many it has."""

    def step(s: Column, n: Column) -> Column:
        here = F.struct(s["line"].alias("line"), s["first"].alias("first"), n.alias("size"))
        after = F.struct((s["line"] + 1).alias("line"), (s["first"] + n).alias("first"), F.lit(0).alias("size"))
        return F.when(s["size"] > 0, s).when(s["first"] + n > word, here).otherwise(after)

    return F.aggregate(counts, F.struct(*[F.lit(0).alias(c) for c in ("line", "first", "size")]), step)


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Iterable[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """``docs`` without the text, a row for each notice that is like a template.

    Adds ``line`` (where the notice begins, from 0; null when it is the whole
    text and spread over lines), ``license`` and ``dice``. Of templates that fit
    the same words the one with most pairs in common counts, then the likest,
    then the last by name. ``templates`` are (license, text), by default all
    known ones; those of two words count only as a line of their own, shorter
    ones never. Texts that are null, empty or without a notice give no row.
    """
    own = ["line", "license", "dice"]
    rest = [F.col(c) for c in docs.columns if c not in {text, *own}]
    listed = list(known_templates() if templates is None else templates)
    hashed = docs.sparkSession.range(1).select(F.array(*[word_pairs(F.lit(t)) for _, t in listed]).cast("array<array<bigint>>")).first()[0]
    known = [(name, len(pairs), sorted(set(pairs))) for (name, _), pairs in zip(listed, hashed) if pairs]
    if not known:
        return docs.limit(0).select(*rest, F.lit(0).alias("line"), F.lit("").alias("license"), F.lit(0.0).alias("dice"))
    needed = lambda size: math.ceil(min_dice / (2 - min_dice) * size - 1e-9)
    constant = F.array(
        *[
            F.struct(
                F.lit(name).alias("license"), F.lit(length).alias("length"), F.lit(len(pairs)).alias("size"),
                F.lit(needed(len(pairs))).alias("needed"), _numbers(pairs).alias("pairs"),
            )
            for name, length, pairs in known
        ]
    )
    table = _table({p for _, _, pairs in known for p in pairs})
    listed_bit = lambda p: F.getbit(
        F.get(table, p.bitwiseAND(F.lit(TABLE - 1)).cast("int")), F.shiftright(p, TABLE.bit_length() - 1).bitwiseAND(F.lit(63)).cast("int")
    )

    def compared(pairs: Column, template: Column, counts: Column) -> Column:
        def one(s: Column) -> Column:
            part = F.array_distinct(F.slice(pairs, s["begin"] + 1, s["end"] - s["begin"] + 1))
            return let(
                F.struct(F.size(part).alias("size"), F.size(F.array_intersect(part, template["pairs"])).alias("shared")),
                lambda n: F.struct(
                    n["shared"].alias("shared"), (2.0 * n["shared"] / (n["size"] + template["size"])).alias("dice"),
                    template["license"].alias("license"), s["begin"].alias("begin"), s["end"].alias("end"),
                    _line(counts, s["begin"]).alias("at"),
                ),
            )

        alone = lambda m: (template["size"] > 1) | ((m["at"]["first"] == m["begin"]) & (m["at"]["size"] == 2))
        return F.filter(F.transform(_stretches(pairs, template, min_dice), one), lambda m: (m["dice"] >= min_dice) & alone(m))

    def apart(found: Column) -> Column:
        none = F.slice(found, 1, 0)
        meets = lambda m: lambda k: (m["begin"] <= k["end"]) & (k["begin"] <= m["end"])
        return F.aggregate(F.sort_array(found, asc=False), none, lambda kept, m: F.when(F.exists(kept, meets(m)), kept).otherwise(F.concat(kept, F.array(m))))

    def notices(pairs: Column) -> Column:
        def search(hits: Column) -> Column:
            enough = lambda t: F.when(F.size(hits) >= t["needed"], F.size(F.array_intersect(t["pairs"], hits)) >= t["needed"]).otherwise(False)
            fitting = F.filter(constant, enough)
            counts = F.transform(F.split(F.col(text), "\n"), lambda line: F.size(F.filter(words(line), lambda w: w != "")))
            every = lambda ts: F.when(F.size(ts) > 0, let(counts, lambda c: apart(F.flatten(F.transform(ts, lambda t: compared(pairs, t, c))))))
            return let(fitting, every)

        def placed(m: Column) -> Column:
            spread = m["end"] + 2 > m["at"]["first"] + m["at"]["size"]
            whole = (m["begin"] == 0) & (m["end"] == F.size(pairs) - 1)
            return F.struct(F.when(~(spread & whole), m["at"]["line"]).alias("line"), m["license"].alias("license"), m["dice"].alias("dice"))

        return F.transform(let(F.filter(pairs, lambda p: listed_bit(p) == 1), search), placed)

    name = unused("_m", docs.columns)
    found = docs.select(*rest, F.explode(let(word_pairs(F.col(text)), notices)).alias(name))
    return found.select(*rest, *[F.col(name)[c].alias(c) for c in own])
