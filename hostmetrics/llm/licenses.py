"""Licence statements in documents: Dice coefficient of word pairs between parts of a text and licence templates.

A part is a sentence, a line, a paragraph, the whole text, or a run of words about as long as a template, wherever lines
and paragraphs end.  Text and templates are normalised alike: letters and digits in lower case, one blank between words.  A template is compared only with parts whose number of word pairs allows
the coefficient to reach the threshold, and texts without any of a few telling words, one of which every such part must
hold, are passed over.  Everything runs as column expressions: no shuffle, one pass over the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

THRESHOLD = 0.8
#: Lengths of the runs of words that a template is compared with, as shares of its own length.
RUN_LENGTHS = (0.85, 0.9, 0.95, 1, 1.05, 1.1, 1.2, 1.3)

#: Words of licences that any other text holds as well.
COMMON_WORDS = frozenset("a an all and any be by following for general if in included including is it not of on one or other possible project provided published related released source subject that the this to under use was with without work".split())

#: Licence name and the usual wording of its notice or of the whole licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is released under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'),
    ("ISC", 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.'),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
]


def normalised(text: Column) -> Column:
    """Lower case letters and digits, single blanks between words; line ends stay."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def all_word_pairs(part: Column) -> Column:
    """Pairs of neighbouring words of a normalised text, in order."""
    words = F.split(part, " ")
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), following, lambda a, b: F.concat_ws(" ", a, b))


def word_pairs(part: Column) -> Column:
    """Distinct pairs of neighbouring words of a normalised text."""
    return F.array_distinct(all_word_pairs(part))


def dice(a: Column, b: Column) -> Column:
    """Dice coefficient of two arrays without repeated elements."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def with_value(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)``, with the value computed once however often the result uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def matching_runs(pairs: Column, entries: Column, every_pair: Column, low: float, threshold: float) -> Column:
    """Best ``score`` and ``name`` of every licence that a run of consecutive word pairs matches.

    Runs start at any pair that their template holds.  A run does not count if a better one of another licence overlaps it.
    ``every_pair`` are the pairs of all templates, ``low`` is the share of a template's pairs that a match holds at least.
    """

    def least(t: Column) -> Column:
        return F.ceil(low * F.size(t["pairs"]) - 1e-9).cast("int")

    def best_runs(t: Column, own: Column) -> Column:
        def best_from(start: Column, number: Column) -> Column:
            full = F.filter(t["lengths"], lambda n: F.get(own, number + least(t) - 1) < start + n)

            def run(n: Column) -> Column:
                score = dice(F.array_distinct(F.slice(pairs, start, n)), t["pairs"])
                return F.struct(score.alias("score"), t["name"].alias("name"), (-n).alias("minus"), start.alias("start"))

            return F.array_max(F.transform(full, run))

        return F.filter(F.transform(own, best_from), lambda r: r["score"] >= threshold)

    def beats(a: Column, b: Column) -> Column:
        better = (a["score"] > b["score"]) | ((a["score"] == b["score"]) & (a["name"] > b["name"]))
        return better & (a["name"] != b["name"]) & (a["start"] < b["start"] - b["minus"]) & (b["start"] < a["start"] - a["minus"])

    # Runs are shorter than a stretch, so that only those of the same and of the next stretches can overlap
    stretch = F.array_max(F.transform(entries, lambda t: F.array_max(t["lengths"])))

    def winners(runs: Column) -> Column:
        def unbeaten(stretches: Column) -> Column:
            def of_stretch(own: Column, number: Column) -> Column:
                around = F.flatten(F.slice(stretches, F.greatest(number, F.lit(1)), F.when(number == 0, 2).otherwise(3)))
                return with_value(around, lambda around: F.filter(own, lambda r: ~F.exists(around, lambda other: beats(other, r))))

            return F.flatten(F.transform(stretches, of_stretch))

        def best(left: Column) -> Column:
            def of_name(name: Column) -> Column:
                return F.struct(F.array_max(F.transform(F.filter(left, lambda r: r["name"] == name), lambda r: r["score"])).alias("score"), name.alias("name"))

            return F.transform(F.array_distinct(F.transform(left, lambda r: r["name"])), of_name)

        numbers = F.sequence(F.lit(0), F.floor(F.size(pairs) / stretch).cast("int"))
        stretches = F.transform(numbers, lambda n: F.filter(runs, lambda r: F.floor(r["start"] / stretch) == n))
        return with_value(with_value(stretches, unbeaten), best)

    def of_templates(likely: Column, known: Column) -> Column:
        numbered = F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), (i + 1).alias("at")))

        def runs(places: Column) -> Column:
            def of_template(t: Column) -> Column:
                own = F.transform(F.filter(places, lambda p: F.array_contains(t["pairs"], p["pair"])), lambda p: p["at"])
                return with_value(own, lambda own: best_runs(t, own))

            return F.flatten(F.transform(likely, of_template))

        return with_value(with_value(F.filter(numbered, lambda p: F.array_contains(known, p["pair"])), runs), winners)

    def of_known(known: Column) -> Column:
        likely = F.filter(entries, lambda t: F.size(F.array_intersect(known, t["pairs"])) >= least(t))
        return with_value(likely, lambda likely: F.when(F.size(likely) > 0, of_templates(likely, known)))

    return with_value(F.array_intersect(pairs, every_pair), of_known)


def telling_words(templates: list[list[str]], least_share: float) -> list[str]:
    """Words such that a text holding ``least_share`` of the word pairs of any template holds at least one of them.

    Long words come first and common ones last.  For each template the words cover more pairs than a match may lack.
    """
    chosen: set[str] = set()
    for pairs in templates:
        words = sorted({w for pair in pairs for w in pair.split(" ")}, key=lambda w: (w not in chosen, w in COMMON_WORDS or w.isdigit(), -len(w), w))
        for word in words:
            covered = sum(not chosen.isdisjoint(pair.split(" ")) for pair in pairs)
            if covered > (1 - least_share) * len(pairs):
                break
            chosen.add(word)
    return sorted(chosen)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, the sorted names of all ``licenses`` found, the best ``score`` and how many parts match.

    A part counts for the template of its best coefficient, if that reaches the threshold.  Of the runs of words, one
    counts for each licence that no other part matches.  One row per input row; without a match, as for a null or empty text, the array is empty and the score null.  Other columns are not read.
    """
    table = docs.sparkSession.createDataFrame(templates, "name string, text string")
    in_order = all_word_pairs(F.trim(F.translate(normalised(F.col("text")), "\n", " ")))
    known = table.select("name", F.array_distinct(in_order).alias("pairs"), F.size(in_order).alias("length")).collect()

    def entry(r: Row) -> Column:
        lengths = sorted({math.ceil(share * r["length"]) for share in RUN_LENGTHS})
        arrays = (F.array(*map(F.lit, values)).alias(name) for name, values in (("pairs", r["pairs"]), ("lengths", lengths)))
        return F.struct(F.lit(r["name"]).alias("name"), *arrays)

    entries = F.array(*map(entry, known))
    every_pair = F.array(*map(F.lit, sorted({pair for r in known for pair in r["pairs"]})))
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold  # sizes that allow the threshold
    telling = telling_words([r["pairs"] for r in known], low)

    def tells(text: Column) -> Column:
        long = (F.contains(text, F.lit(word)) for word in telling if len(word) > 3)
        short = "|".join(word for word in telling if len(word) <= 3)
        return reduce(Column.__or__, [*long, *([F.rlike(text, F.lit(rf"\b(?:{short})\b"))] if short else [])])

    def fitting(pairs: Column) -> Column:
        return F.filter(entries, lambda t: (F.size(pairs) >= low * F.size(t["pairs"])) & (F.size(pairs) <= high * F.size(t["pairs"])))

    def best(pairs: Column) -> Column:
        return F.array_max(F.transform(fitting(pairs), lambda t: F.struct(dice(pairs, t["pairs"]).alias("score"), t["name"].alias("name"))))

    def plain(part: Column) -> Column:
        return F.regexp_replace(F.trim(F.translate(normalised(part), "\n", " ")), " +", " ")

    text = F.lower("text")
    parts = F.array_distinct(
        F.concat(F.split(text, r"\n|(?<=[.!?]) +"), F.split(text, r"\n"), F.split(text, r"\n\s*\n"), F.array(text))
    )
    scores = F.transform(F.transform(F.transform(F.filter(parts, tells), plain), word_pairs), best)
    runs = with_value(all_word_pairs(plain(text)), lambda pairs: matching_runs(pairs, entries, every_pair, low, threshold))
    none = F.array().cast("array<struct<score: double, name: string>>")
    found = docs.select(
        "doc_id",
        F.coalesce(F.when(tells(text), F.filter(scores, lambda m: m["score"] >= threshold)), none).alias("matches"),
        F.coalesce(F.when(tells(text), runs), none).alias("runs"),
    )
    names = F.transform("matches", lambda m: m["name"])
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.concat(names, F.transform("runs", lambda m: m["name"])))).alias("licenses"),
        F.array_max(F.transform(F.concat("matches", "runs"), lambda m: m["score"])).alias("score"),
        (F.size("matches") + F.size(F.filter("runs", lambda m: ~F.array_contains(names, m["name"])))).cast("long").alias("n_matches"),
    )
