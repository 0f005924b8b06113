"""Licence notices planted in made-up documents are found, and nothing else is."""

from martloom.llm.licences import TEMPLATES, find_licences

PROSE = "the other day all of this was said with a version of it under the tree"


def test_planted_notices(spark):
    rows, wanted = [(900, None), (901, ""), (902, PROSE * 50), (903, "no license under the version 3 general, rights all")], set()
    for i, (family, notice) in enumerate((f, n) for f, all_ in TEMPLATES.items() for n in all_):
        rows.append((i, f"{PROSE}\n{notice.upper() if i % 2 else notice}\n{PROSE}"))
        wanted.add((i, 1, len(PROSE) + 1, family))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, family string")
    assert {(r.doc_id, r.paragraph, r.start, r.family) for r in find_licences(docs).collect()} == wanted


#: The usual headers as source files carry them, wrapped and behind comment signs.
WRAPPED = {
    "BSD": """ * Copyright (c) 2020, the authors
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. See below. */""",
    "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,""",
    "GPL-2.0": """   Frob is free software; you can redistribute it and/or modify it under the terms
   of the GNU General Public License as published by the Free Software Foundation;
   either version 2 of the License, or (at your option) any later version.""",
    "LGPL": """// This library is free software; you can redistribute it and/or
// modify it under the terms of the GNU Lesser General Public
// License as published by the Free Software Foundation; either
// version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU Affero General Public License as published by the Free Software Foundation, either
version 3 of the License, or (at your option) any later version.""",
    "Apache-2.0": """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at""",
    "MIT": """Permission is hereby granted, free of charge, to any
person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the""",
}


def test_wrapped_notices(spark):
    docs = spark.createDataFrame([(i, f"{PROSE}\n\n{t}\n{PROSE}") for i, t in enumerate(WRAPPED.values())], "doc_id long, text string")
    assert sorted((r.doc_id, r.family) for r in find_licences(docs).collect()) == list(enumerate(WRAPPED))


def test_several_notices_in_a_line(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0 or the MIT License, at your option.": ["Apache-2.0", "MIT"],
        "Dual licensed under the MIT and GPL licenses.": ["MIT", "GPL"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        f"Released under the MIT License. {PROSE * 40} All rights reserved. {PROSE * 40} Licensed under CC BY-SA 4.0. Released under the MIT License.":
            ["MIT", "proprietary", "CC-BY-SA-4.0", "MIT"],
        f"{PROSE} or the MIT License and GPL": [],
    }
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[r.family for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i] for i in range(len(texts))] == list(texts.values())
    assert all(list(texts)[r.doc_id][r.start :].startswith(r.notice) for r in rows)


#: Short wordings that state a licence, and sentences that only talk about one.
SHORT = {
    "MIT License": ["MIT"],
    "MIT License\n\nCopyright (c) 2020 the authors": ["MIT"],
    "This crate is Apache-2.0 licensed.": ["Apache-2.0"],
    "MIT licensed": ["MIT"],
    "The MIT License (MIT)": ["MIT"],
    "# License\n\nThis project is licensed under GPL v3.": ["GPL-3.0"],
    "License: GPL v3": ["GPL-3.0"],
    "Photos are available under CC BY-SA 3.0": ["CC-BY-SA-3.0"],
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that": ["ISC"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "are made available under the terms of the Eclipse Public License v2.0": ["EPL-2.0"],
    "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable for any damages\narising from the use of this software.": ["Zlib"],
    "We compared the MIT License with older ones.": [],
    "She gave a talk about the Apache License and its history.": [],
    "You should have received a copy of the GNU General Public License along with this program.": [],
    "Nobody at the table had heard of the Eclipse Public License, Version 2.0 before that evening.": [],
}


def test_short_wordings_and_mere_mentions(spark):
    texts = [*SHORT, *(f"{PROSE} {i}" for i in range(40))]
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.doc_id < len(SHORT) for r in rows)
    got = {text: [r.family for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i] for i, text in enumerate(SHORT)}
    assert got == SHORT


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
