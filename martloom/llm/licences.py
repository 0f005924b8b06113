"""Licence notices in documents, found by a trained classifier of text stretches.

A text is read paragraph by paragraph, up to a line without letters or digits, so that
wrapped notices and comment signs don't matter. Wherever word pairs of a template gather,
a sparse logistic regression over word n-grams gives that stretch the probability of every
licence family and of being no notice at all. Every family that is likelier than no notice
and that its template confirms is reported, at each place. Where only a licence's name
stands, such as a title or "MIT licensed", a second classifier of the words around it tells
whether the name states a licence or is merely talked about. Both are trained on the wordings
below, embedded in made-up surroundings, against lines of a bounded sample of documents.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.linear import fit_softmax, fit_temperature, softmax, with_bias

#: What licences are called in a notice, by SPDX identifier or family. GPL is the one without a version.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License", "the AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD": ["the BSD License", "a BSD-style license", "the 3-Clause BSD License", "the BSD 2-Clause License"],
    "BSL-1.0": ["the Boost Software License", "the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-1.0": ["the Eclipse Public License, Version 1.0", "the Eclipse Public License v1.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0", "the Eclipse Public License v2.0"],
    "GPL": ["the GNU General Public License", "the GPL"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3", "the GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL": ["the LGPL", "the GNU Lesser General Public License", "the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
}
CC_KINDS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
NAMES |= {
    f"CC-{kind}-{version}": [f"CC {kind} {version}", f"a Creative Commons {words} {version} {reach} License"]
    for kind, words in CC_KINDS.items() for version, reach in CC_VERSIONS.items()
}
#: Short identifiers, where they are not the family's own name.
IDS = {"BSD": ["BSD-3-Clause", "BSD-2-Clause", "BSD"], "GPL": ["GPL"], "LGPL": ["LGPL-2.1", "LGPL-3.0", "LGPL"]}
FRAMES = ["Licensed under {}.", "This work is licensed under {}.", "Released under {}.", "Distributed under {}."]
GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
GNU_ONLY = [
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version {} as published by the Free Software Foundation.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version {} of the License.",
]
#: Paragraphs that are a licence's title. {} is its name.
TITLES = ["{}", "The {}", "The {} (MIT)", "{} Copyright (c) 2020"]
#: Where the name of a licence states the licence of a work.
STATING = [
    "License {}", "{} licensed", "licensed under {}", "licensed under the {}", "released under the {}", "released under {}", "available under the {}",
    "under the terms of the {}", "distributed under the {}", "published under {}", "provided under the {}", "this project is {}", "the code is {}",
    "covered by the {}", "subject to the {}", "{} see the LICENSE file", "{} applies to this work", "the license is {}", "uses the {} license",
]
#: Where it is only talked about.
MENTIONING = [
    "the history of the {}", "compared the {} with", "compared {} and", "what the {} allows", "a talk about the {}", "questions about the {}", "unlike the {}",
    "projects that use the {} are", "whether the {} is", "the {} was written by", "how the {} differs from", "chose the {} over", "an article on the {}",
    "the text of the {} is long", "incompatible with the {}", "compatible with the {}", "read the {} and", "the {} is a popular license", "the {} requires", "the {} does not",
    "see the {} for more details", "you should have received a copy of the {} along with this program", "or the {}", "and the {}", "like the {}", "such as the {}", "the {}", "a {}",
]
CC_TEXT = "You accept and agree to be bound by the terms and conditions of this Creative Commons {} 4.0 International Public License."
#: The standard file headers, and the titles or grants of the licence texts.
TEXTS = {
    "AGPL-3.0": [GNU_HEADER.format("program", "Affero General Public License", "3"), "GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may not use this file except in compliance with the License.", "Apache License Version 2.0, January 2004",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license."],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related rights.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "The person who associated a work with this deed has dedicated the work to the public domain.",
    ],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."],
    "GPL": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "GPL-2.0": [GNU_HEADER.format("program", "General Public License", "2"), *(t.format("2") for t in GNU_ONLY), "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": [GNU_HEADER.format("program", "General Public License", "3"), *(t.format("3") for t in GNU_ONLY), "GNU General Public License Version 3, 29 June 2007"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License.",
        *(
            GNU_HEADER.format(thing, f"{name} General Public License", version)
            for thing in ("library", "program") for name, version in (("Lesser", "2.1"), ("Lesser", "3"), ("Library", "2"))
        ),
        "GNU Lesser General Public License Version 2.1, February 1999", "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."],
    "proprietary": ["All rights reserved."],
}
TEXTS |= {f"CC-{kind}-4.0": [CC_TEXT.format(words)] for kind, words in CC_KINDS.items()}
#: Wordings of licence notices by family.
TEMPLATES = {
    f: [frame.format(name) for name in NAMES.get(f, []) for frame in FRAMES] + TEXTS.get(f, [])
    + [f"SPDX-License-Identifier: {i}" for i in IDS.get(f, [f]) if f in NAMES]
    for f in sorted({*NAMES, *TEXTS})
}
#: How a notice goes on to name a further licence; these count only after another notice.
FURTHER = {
    f: [f"{joint} {name}" for joint in ("or", "and") for name in dict.fromkeys([*names, *(n.removeprefix("the ") for n in names), *IDS.get(f, [f])])]
    for f, names in NAMES.items()
}
#: Words that may stand between a notice and the further licence, such as a web address.
MOST_BEFORE_FURTHER = 12
UNKNOWN = "unknown"
#: Words on each side of a licence's name that tell whether it states a licence.
AROUND = 3
WORD = re.compile(r"[A-Za-z0-9]+")
#: Lines without a letter or digit between two paragraphs.
BREAK = re.compile(r"\n[\W_]*\n")
#: The share of a template's words that must stand in the text in order.
LEAST_SIMILARITY = 0.8
#: Other words that may stand between those of a template.
MOST_BETWEEN = 2
#: What a licence's name has more than that of its relatives; a template without the word doesn't confirm a text with it.
RELATIVES = {"affero", "lesser", "nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike"}
#: Words that must not be missing from a text, like numbers.
TELLING = RELATIVES | {"agplv3", "apache", "boost", "bsd", "cc", "cc0", "eclipse", "gnu", "gpl", "gplv2", "gplv3", "isc", "lgpl", "mit", "mozilla", "mpl", "unlicense", "v1", "v2", "v3", "zlib"}


def split_words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def grams(words: list[str]) -> set[str]:
    """The word pairs and triples."""
    return {" ".join(words[i : i + n]) for n in (2, 3) for i in range(len(words) - n + 1)}


def short_names() -> dict[tuple[str, str], list[tuple[list[str], str]]]:
    """(words, family) of every licence's names, longest first, by their first two words."""
    found = defaultdict(list)
    for family, names in NAMES.items():
        ids = IDS.get(family, [family])
        alone = [text for i in ids if len(split_words(i)) == 1 for text in (f"{i} licensed", f"License: {i}")]
        for name in [*(re.sub("^(the|an?) ", "", n) for n in names), *ids, *alone]:
            words = split_words(name)
            if len(words) > 1 and (words, family) not in found[words[0], words[1]]:
                found[words[0], words[1]].append((words, family))
    return {pair: sorted(named, key=lambda x: (-len(x[0]), x)) for pair, named in found.items() if named}


def surroundings(words: list[str], first: int, last: int) -> list[str]:
    """The words around a name, which {} stands for, with marks where the paragraph begins and ends."""
    marked = ["^", *words[:first], "{}", *words[last + 1 :], "$"]
    return marked[max(0, first + 1 - AROUND) : first + 2 + AROUND]


class Template:
    def __init__(self, family: str, text: str, further: bool = False):
        self.family, self.words, self.further = family, split_words(text), further
        self.all = set(self.words)
        self.telling = {i for i, w in enumerate(self.words) if w in TELLING or w.isdigit()}
        self.missing = int(len(self.words) * (1 - LEAST_SIMILARITY) + 1e-9)
        #: A missing word breaks two pairs, one in between breaks one.
        self.least_pairs = max(1, len(self.words) - 1 - 2 * self.missing - MOST_BETWEEN)

    def places(self, words: list[str], pairs: list[tuple[int, int]]) -> Iterator[tuple[float, list[int]]]:
        """(similarity, places of the template's words) wherever it stands in words.

        pairs has (shift, place in the template) of every word pair that both have; those
        of one notice are shifted nearly alike.
        """
        pairs.sort()
        width, first, last, behind = self.missing + MOST_BETWEEN, 0, 0, -1
        while first < len(pairs):
            shift = pairs[first][0]
            last = max(last, first)
            while last < len(pairs) and pairs[last][0] <= shift + width:
                last += 1
            found = None
            if last - first >= self.least_pairs and len({j for _, j in pairs[first:last]}) >= self.least_pairs:
                found = self.match(words, max(shift, behind + 1, 0), pairs[last - 1][0] + len(self.words) + MOST_BETWEEN)
            if found:
                yield found
                behind = found[1][-1]
            first += 1
            while first < len(pairs) and (pairs[first][0] == shift or pairs[first][0] + pairs[first][1] <= behind):
                first += 1

    def match(self, words: list[str], start: int, end: int) -> tuple[float, list[int]] | None:
        near = words[start:end]
        if len(self.all.intersection(near)) < len(self.all) - self.missing:
            return None
        blocks = [b for b in SequenceMatcher(None, self.words, near, autojunk=False).get_matching_blocks() if b.size]
        least = LEAST_SIMILARITY * len(self.words) - 1e-9
        size = sum(b.size for b in blocks)
        for end_, beside in ((0, 1), (-1, -2)):  # words that stand apart belong to the text around the notice
            while len(blocks) > 1 and size - blocks[end_].size >= least:
                a, b = sorted((blocks[end_], blocks[beside]))
                if b.b - a.b - a.size < blocks[end_].size:
                    break
                size -= blocks.pop(end_).size
        at = [start + b.b + i for b in blocks for i in range(b.size)]
        if size < least or at[-1] - at[0] + 1 - size > self.missing + MOST_BETWEEN:
            return None
        if self.telling - {b.a + i for b in blocks for i in range(b.size)} or (RELATIVES - self.all).intersection(words[at[0] : at[-1] + 1]):
            return None
        return size / len(self.words), at


@dataclass
class NgramClassifier:
    """A logistic regression over the word pairs and triples in columns, with calibrated probabilities."""

    columns: dict[str, int]
    weights: np.ndarray
    temperature: float

    def chances(self, words: list[str]) -> np.ndarray:
        known = [self.columns[g] for g in grams(words) if g in self.columns]
        return softmax((self.weights[known].sum(axis=0) + self.weights[-1])[None, :] * self.temperature)[0]


@dataclass
class LicenceModel:
    families: list[str]
    family: NgramClassifier
    statement: NgramClassifier

    @cached_property
    def templates(self) -> list[Template]:
        return [Template(f, t, table is FURTHER) for table in (TEMPLATES, FURTHER) for f, all_ in table.items() for t in all_]

    @cached_property
    def pairs(self) -> dict[tuple[str, str], list[tuple[int, int]]]:
        """(template, place in it) by word pair."""
        found = defaultdict(list)
        for k, template in enumerate(self.templates):
            for j, pair in enumerate(zip(template.words, template.words[1:], strict=False)):
                found[pair].append((k, j))
        return dict(found)

    @cached_property
    def names(self) -> dict[tuple[str, str], list[tuple[list[str], str]]]:
        return short_names()

    def named(self, words: list[str]) -> Iterator[tuple[float, str, list[int]]]:
        """(probability, family, places) of every licence name that states a licence."""
        for i, pair in enumerate(zip(words, words[1:], strict=False)):
            for name, family in self.names.get(pair, ()):
                if words[i : i + len(name)] == name:
                    chance = float(self.statement.chances(surroundings(words, i, i + len(name) - 1))[1])
                    if chance > 0.5:
                        yield chance, family, list(range(i, i + len(name)))
                    break

    def notices(self, words: list[str]) -> list[tuple[int, int, str, float, float]]:
        """(first word, last word, family, probability, similarity) of every notice in a paragraph."""
        shared = defaultdict(list)
        for i, pair in enumerate(zip(words, words[1:], strict=False)):
            if pair in self.pairs:
                for k, j in self.pairs[pair]:
                    shared[k].append((i - j, j))
        found = []
        for k, pairs in shared.items():
            template = self.templates[k]
            if len(pairs) >= template.least_pairs:
                for alike, at in template.places(words, pairs):
                    chances = self.family.chances(words[at[0] : at[-1] + 1])
                    chance = chances[self.families.index(template.family)]
                    if chance > chances[self.families.index(UNKNOWN)]:
                        found.append((len(at) - (len(template.words) - len(at)) / 2, alike, float(chance), template.family, at, template.further))
        found += [(len(at), 1.0, chance, family, at, False) for chance, family, at in self.named(words)]
        taken, kept = defaultdict(set), []
        for _, alike, chance, family, at, further in sorted(found, key=lambda x: (-x[0], -x[1], -x[2], *x[3:])):
            # a shorter wording of the same notice, or of a relative, names the licence by the same words
            name = {i for i in at if words[i] in TELLING or words[i].isdigit()} or set(at)
            if any(family in taken[i] for i in at) or all(taken[i] for i in name):
                continue
            for i in at:
                taken[i].add(family)
            kept.append((at[0], at[-1], family, chance, alike, further))
        notices, end = [], -np.inf
        for *notice, further in sorted(kept):
            if not further or notice[0] - end - 1 <= MOST_BEFORE_FURTHER:
                notices.append(tuple(notice))
                end = notice[1]
        return notices

    def find(self, text: str) -> Iterator[tuple[int, int, str, float, float, str]]:
        """(line, start, family, probability, similarity, notice) of every notice in text."""
        start, line, counted, telling = 0, 0, 0, self.pairs.keys() | self.names.keys()
        for end, after in [*(m.span() for m in BREAK.finditer(text)), (len(text), len(text))]:
            words = split_words(text[start:end])
            if not telling.isdisjoint(zip(words, words[1:], strict=False)) and (notices := self.notices(words)):
                spans = [m.span() for m in WORD.finditer(text, start, end)]
                for first, last, family, chance, alike in notices:
                    begin, stop = spans[first][0], spans[last][1]
                    while stop < end and text[stop] in ".:;)":
                        stop += 1
                    line, counted = line + text.count("\n", counted, begin), begin
                    yield line, begin, family, chance, alike, text[begin:stop]
            start = after


def fit(rows: list[tuple[list[str], int]], known: set[str], classes: int) -> NgramClassifier:
    """Learn the class of each row's words from the n-grams in known; a fifth of the rows sets the temperature."""
    columns = {g: i for i, g in enumerate(sorted(known))}
    x = np.zeros((len(rows), len(columns)), dtype=np.float32)
    for i, (words, _) in enumerate(rows):
        x[i, [columns[g] for g in grams(words) if g in columns]] = 1
    y, held = np.array([kind for _, kind in rows]), np.arange(len(rows)) % 5 == 4
    weights = fit_softmax(x[~held], y[~held], classes)
    return NgramClassifier(columns, weights, fit_temperature(with_bias(x[held]) @ weights, y[held]))


def train(others: list[str], copies: int = 20, seed: int = 11) -> LicenceModel:
    """Train on variations of the wordings above against other paragraphs."""
    pick, families = random.Random(seed), [*sorted(TEMPLATES), UNKNOWN]
    plain = [split_words(p)[:60] for p in others] or [["plain", "text"]]

    def embedded(words: list[str], most: int) -> tuple[list[str], int]:
        around = pick.choice(plain)
        cut = pick.randrange(len(around) + 1)
        before = around[:cut][-most:]
        return before + words + around[cut:][:most], len(before)

    notices = [(split_words(t), families.index(f)) for table in (TEMPLATES, FURTHER) for f, all_ in table.items() for t in all_]
    rows = [(embedded(words, 8)[0], family) for words, family in notices for _ in range(copies)]
    rows += [(words, families.index(UNKNOWN)) for words in plain]
    pick.shuffle(rows)

    uses, known = [], set()
    for kind, frames in ((1, TITLES), (1, STATING), (0, MENTIONING)):
        for frame in frames:
            words = [w.lower() for w in re.findall(r"{}|\w+", frame)]
            at = words.index("{}")
            known |= grams(surroundings(words, at, at))
            for _ in range(copies):
                text, first = (words, 0) if frames is TITLES else embedded(words, AROUND)
                uses.append((surroundings(text, first + at, first + at), kind))
    for _ in range(len(uses)):  # a name amid any other words states nothing
        text, first = embedded(["{}"], AROUND)
        if len(text) > 1:
            uses.append((surroundings(text, first, first), 0))
    pick.shuffle(uses)
    return LicenceModel(families, fit(rows, set().union(*(grams(words) for words, _ in notices)), len(families)), fit(uses, known, 2))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 500, sample_lines: int = 20) -> DataFrame:
    """One row for each licence notice in the whole text of every row of docs.

    Columns: id_col, paragraph and start (where it begins, from 0, in lines and characters),
    family, probability, similarity, notice (its text). NULL and empty texts have none;
    repeated rows report theirs each. The first sample_lines lines of at most sample_rows documents,
    chosen by a hash of their id, teach what other paragraphs look like, by up to 60 words each; lines
    that name a licence are left out of them. The scan itself reads every text to its end.
    """
    # About twice the rows wanted have a hash this low; without the bound every task would send its own lowest ones.
    highest = min(2**63 - 1, -(2**63) + 2**64 * 2 * sample_rows // max(1, docs.count()))
    low = docs.where(F.col(text_col).isNotNull() & (F.xxhash64(id_col) <= highest)).select(id_col, text_col)
    sample = low.orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
    lines = [line for row in sample.collect() for line in row[1].split("\n")[:sample_lines] if not re.search("licen[sc]|rights|permi", line.lower())]
    model = train(lines[: 4 * sample_rows])
    kind = docs.schema[id_col].dataType.simpleString()
    types = [pa.int32(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
    names = ["paragraph", "start", "family", "probability", "similarity", "notice"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *hit) for row, text in enumerate(batch.column(1)) for hit in model.find(text.as_py() or "")]
            at, *columns = zip(*found, strict=True) if found else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], [id_col, *names]
            )

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, paragraph int, start bigint, family string, probability double, similarity double, notice string"
    )
