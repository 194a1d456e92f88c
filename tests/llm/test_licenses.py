"""License notices: each known wording, near misses and odd texts."""

from __future__ import annotations

import random

import pytest

from claimlens.llm import licenses


@pytest.mark.parametrize("name,text", licenses.NOTICES)
def test_every_notice_is_found_in_other_text(name, text):
    before, after = "Some words of the text.\n", "\nAnd more of them, 2.0 times."
    wrapped = " ".join(text.upper().split())
    found, = licenses.find_notices(before + wrapped + after)
    assert (found.license, found.different) == (name, 0) and found.saved > 0
    assert (before + wrapped + after)[found.start:found.end] == wrapped.rstrip(".")


def test_wording_decides():
    def names(text):
        return [f.license for f in licenses.find_notices(text)]

    assert names("This work is licensed under the GNU General Public License, version 3.") == ["GPL-3.0"]
    assert names("This work is licensed under the GNU General Public License, version 4.") == []
    assert names("Released under the MIT license. Licensed under CC BY 4.0") == ["MIT", "CC-BY-4.0"]
    assert names("He was licensed to drive. Permission was released. Rights.") == []
    long = dict((n, t) for n, t in licenses.NOTICES)["ISC"].replace("software", "font")
    found, = licenses.find_notices(long)
    assert (found.license, found.different) == ("ISC", 1)


GNU = """{} is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {} for more details."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

{} Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
{} Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED."""
NEITHER = """{} Neither the name of {} nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""


@pytest.mark.parametrize("name,text", [
    *((license, GNU.format(who, mark, title, version, title)) for license, title, version in [
        ("GPL-3.0", "General Public License", "3"), ("GPL-2.0", "General Public License", "2"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3")] for who, mark in [("This program", ":"), ("Some Library", ";")]),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this
        file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3"),
    ("BSD-2-Clause", BSD.format("1.", "2.", "")), ("BSD-2-Clause", BSD.format("*", "*", "")),
    ("BSD-3-Clause", BSD.format("1.", "2.", NEITHER.format("3.", "the University"))),
    ("BSD-3-Clause", BSD.format("*", "*", NEITHER.format("*", "the Institute of Mills and Rivers of the Northern Towns"))),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
])
def test_usual_headers_and_texts(name, text):
    assert [f.license for f in licenses.find_notices(f"/* Some file.\n * {text}\n */ int main")] == [name]


@pytest.mark.parametrize("text,names", [
    ("SPDX-License-Identifier: MIT", ["MIT"]), ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
    ("It is licensed under the terms of the MIT license.", ["MIT"]), ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("The photos are licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]), ("Released under the GPL v3", ["GPL-3.0"]),
    ("""This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0
        which is available at""", ["EPL-2.0"]),
    ("""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
        Documentation License, Version 1.3 or any later version""", ["GFDL-1.3"]),
    ("All rights reserved by the king", []), ("It is not released under the MIT License", []),
    ("It isn't licensed under CC BY 4.0. All rights reserved.", ["all-rights-reserved"]),
])
def test_short_forms_and_denials(text, names):
    assert [f.license for f in licenses.find_notices(text)] == names


def test_equals_trying_every_notice_at_every_place():
    known = [(name, [w for w, _, _ in licenses._reading(text)]) for name, text in licenses.NOTICES]

    def plain(text):
        words, at, found = licenses._reading(text), 0, []
        while at < len(words):
            fits = [(len(n), name) for name, n in known if n == [w for w, _, _ in words[at:at + len(n)]]]
            if fits:
                size, name = max(fits, key=lambda f: f[0])
                found.append((name, words[at][1], words[at + size - 1][2]))
            at += max(fits)[0] if fits else 1
        return found

    rng = random.Random(3)
    for _ in range(60):
        parts = [w for _, text in rng.sample(licenses.NOTICES, 4) for w in (" ".join(text.split()), "and some rights of the river", "were released in May.")]
        text = " ".join(parts)
        assert [f[:3] for f in licenses.find_notices(text)] == plain(text)


def test_unknown_version_is_no_notice():
    assert licenses.find_notices(GNU.format("This program", ":", "General Public License", "4", "General Public License")) == []


def test_documents(spark):
    rows = [(1, "All rights reserved.", "x"), (2, None, "x"), (3, "", "x"), (4, "x " * 50_000 + "Licensed under CC BY 4.0", "x"),
            (5, "unlicensed copyrights", "x"), (None, "All rights reserved.", "x"), (1, "All rights reserved.", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = sorted((r.doc_id or 0, r.license, r.start, r.end) for r in licenses.scan_licenses(docs).collect())
    notice = ("all-rights-reserved", 0, 19)
    assert got == [(0, *notice), (1, *notice), (1, *notice), (4, "CC-BY-4.0", 100_000, 100_024)]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
