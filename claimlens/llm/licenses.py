"""License notices in texts, recognised by how well known wordings compress them.

Words such as "licensed" or "permission" mark the places to look at.  There, a
block as long as each known notice is compressed by zstandard with that notice as
a raw dictionary.  The notices are ranked by the octets that this saves against
compression without a dictionary.  In this order they are compared word by word, and
the first that is confirmed names the license: a short notice has to be there word
for word, a long one may differ in one word of twenty, since names and line breaks
vary, but not in its version or in words that tell related licenses apart.  A notice
that the text denies ("not released under") is none.

The full text of a long license is recognised by its title and date.

Only texts with such a word leave the JVM.  Case, punctuation and line breaks
don't count as wording, but numbers do.  "Licensed", "released" and "distributed" are
one word here, "under the terms of the" reads as "under", and "version 2" and "v2" as "2".

Defined cases: null and empty texts have no notices; each notice of a text gives
a row; repeated documents give repeated rows; ties go to the notice listed first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.tables import read_table

_GNU = (
    ("GPL-3.0", "General Public License", "GPL", "3", "29 June 2007"),
    ("GPL-2.0", "General Public License", "GPL", "2", "June 1991"),
    ("LGPL-3.0", "Lesser General Public License", "LGPL", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1", "February 1999"),
    ("LGPL-2.0", "Library General Public License", "LGPL", "2", "June 1991"),
    ("AGPL-3.0", "Affero General Public License", "AGPL", "3", "19 November 2007"),
)
_GNU_NOTICES = tuple((license, wording) for license, name, short, version, date in _GNU for wording in (
    f"""redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software
        Foundation, either version {version} of the License""",
    f"""redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the
        Free Software Foundation""",
    f"GNU {name} Version {version}, {date}",
    *(f"Licensed under the {title}, version {version}" for title in (f"GNU {name}", f"GNU {short}", short)),
    f"Licensed under the {short}v{version}")) + tuple(
        (f"GFDL-{version}", f"""Permission is granted to copy, distribute and/or modify this document under the terms of the
        GNU Free Documentation License, Version {version}""") for version in ("1.1", "1.2", "1.3"))
_COMMONS_NOTICES = tuple(
    (f"CC-{code}-{version}", wording)
    for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
    for version, scope in (("4.0", "International"), ("3.0", "Unported"))
    for wording in (f"licensed under a Creative Commons {name} {version} {scope} License", f"Licensed under CC {code} {version}"))
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution."""
_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Licensed under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("all-rights-reserved", "All rights reserved"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies."""),
    ("BSD-4-Clause", f"""{_BSD} 3. All advertising materials mentioning features or use of this software must
        display the following acknowledgement: This product includes software developed by"""),
    ("BSD-3-Clause", f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission."""),
    # Names of holders may be long, so the start of the clause is enough.
    ("BSD-3-Clause", f"{_BSD} 3. Neither the name of"),
    ("BSD-3-Clause", f"{_BSD} 3. The name of the author may not be used to endorse or promote products"),
    ("BSD-3-Clause", f"{_BSD} 3. The names of the contributors may not be used to endorse or promote products"),
    ("BSD-2-Clause", _BSD),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions"""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "under the terms of the Eclipse Public License v1.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)
_WORDINGS = _TEXTS + _GNU_NOTICES + _COMMONS_NOTICES
_IDENTIFIERS = tuple(
    (license, f"SPDX-License-Identifier: {license}{suffix}") for license in dict(_WORDINGS) if license != "all-rights-reserved"
    for suffix in (("", "-only", "-or-later") if "GPL" in license or "GFDL" in license else ("",)))
#: Known wordings by license.
NOTICES = _IDENTIFIERS + _WORDINGS
#: Every notice has one of these words; a block is laid out from its first one.
CUES = ("licensed", "released", "distributed", "rights", "permission", "redistribution", "redistribute", "gnu", "apache",
        "mozilla", "cc0", "eclipse", "spdx")
#: Verbs that mean the same in a notice.
SAME = {"released": "licensed", "distributed": "licensed"}
#: Words between "under" and a license's name that don't matter.
FILLERS = frozenset(("the", "a", "an", "terms", "and", "conditions", "of"))
#: A word before a notice that denies it ("t" as in "isn't"), and one after "reserved" that makes it a plain sentence.
DENIALS, RESERVERS = frozenset(("not", "never", "nor", "t")), frozenset(("by", "for", "to"))
#: Words that tell related licenses apart, as numbers do in a notice with a version.
TELLING = frozenset(("lesser", "library", "affero"))
#: Words that may differ, as a share of the notice's words.
DIFFERENT = 0.05
LEVEL = 3
_WORD = re.compile(r"[^\W_]+")
_VERSION = re.compile(r"v(?=\d)")


class Notice(NamedTuple):
    license: str
    words: list[str]
    cue: int  # position of the first cue
    versioned: bool
    compressor: zstandard.ZstdCompressor


class Found(NamedTuple):
    license: str
    start: int
    end: int
    saved: float
    different: int


def _reading(text: str) -> list[tuple[str, int, int]]:
    """The words that count as wording, with their places in the text."""
    words: list[tuple[str, int, int]] = []
    for m in _WORD.finditer(text):
        word = m[0].lower()
        if words and words[-1][0] == "under" and word in FILLERS:
            continue
        if word[0].isdigit() and words and words[-1][0] in ("version", "v"):
            words.pop()
        words.append((SAME.get(word, _VERSION.sub("", word) if word[0] == "v" else word), m.start(), m.end()))
    return words


@lru_cache(maxsize=1)
def _notices() -> tuple[tuple[Notice, ...], zstandard.ZstdCompressor]:
    known: dict[str, Notice] = {}
    for name, text in NOTICES:
        words = [w for w, _, _ in _reading(text)]
        wording = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        cue = next(i for i, w in enumerate(words) if w in CUES)
        known.setdefault(" ".join(words), Notice(name, words, cue, "version" in text.lower(), _compressor(dict_data=wording)))
    return tuple(known.values()), _compressor()


def _compressor(**options) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False, **options)


def _differences(notice: list[str], block: list[str]) -> tuple[int, int, int]:
    """Words missing from or added to the notice, and where it starts and ends in the block."""
    same = [m for m in SequenceMatcher(None, notice, block, autojunk=False).get_matching_blocks() if m.size]
    if not same:
        return len(notice), 0, 0
    start, end = same[0].b, same[-1].b + same[-1].size
    kept = sum(m.size for m in same)
    return max(len(notice), end - start) - kept, start, end


def _telling(words: list[str], versioned: bool) -> list[str]:
    return [w for w in words if w in TELLING or versioned and w.isdigit()]


def _confirmed(notice: Notice, words: list[tuple[str, int, int]], start: int, block: list[str]) -> tuple[int, int, int] | None:
    """(differing words, first word, end) of the notice in a block of the text, if its wording is there."""
    different, first, last = _differences(notice.words, block)
    if different > DIFFERENT * len(notice.words) or (
            _telling(notice.words, notice.versioned) != _telling(block[first:last], notice.versioned)):
        return None
    first, last = start + first, start + last
    if first and words[first - 1][0] in DENIALS:
        return None
    if notice.words[-1] == "reserved" and last < len(words) and words[last][0] in RESERVERS:
        return None
    return different, first, last


def find_notices(text: str) -> list[Found]:
    """All notices of a text in order; positions count code points."""
    words = _reading(text)
    known, plain = _notices()
    found, free = [], 0
    for at, (word, _, _) in enumerate(words):
        if word not in CUES or at < free:
            continue
        ranked = []
        for order, notice in enumerate(known):
            if notice.words[notice.cue] != word:
                continue
            start = max(free, at - notice.cue)
            # A long notice may have gained words, so its block is a little longer.
            block = [w for w, _, _ in words[start:at - notice.cue + len(notice.words) + int(len(notice.words) * DIFFERENT)]]
            octets = " ".join(block).encode()
            saved = len(plain.compress(octets)) - len(notice.compressor.compress(octets))
            if saved > 0:
                ranked.append((-saved, order, start, block, len(octets)))
        for less, order, start, block, size in sorted(ranked):
            place = _confirmed(known[order], words, start, block)
            if place:
                different, first, free = place
                found.append(Found(known[order].license, words[first][1], words[free - 1][2], -less / size, different))
                break
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """A row per notice: doc_id, license, start, end, saved (share of bytes) and different (words)."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *f) for i, text in enumerate(batch["text"]) for f in find_notices(text)]
            hits = pd.DataFrame(rows, columns=["row", *Found._fields])
            hits.insert(0, "doc_id", batch["doc_id"].to_numpy()[hits.pop("row").to_numpy(dtype=int)])
            yield hits

    marked = docs.where(F.col("text").rlike(rf"(?i)(?<![\p{{L}}\p{{N}}])({'|'.join(CUES)})(?![\p{{L}}\p{{N}}])"))
    return marked.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        scan, "doc_id string, license string, start int, end int, saved double, different int"
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
