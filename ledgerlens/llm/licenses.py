"""License notices in documents, found by fingerprint and confirmed by alignment.

Each template's words give winnowed fingerprints, kept in an inverted index
(fingerprint to template and place).  A document is fingerprinted alike; hits
that lie near one diagonal propose a template and a region.  A banded
alignment of the region's words with the template's words then tells how much
of the template is there and which characters it spans, so changed, missing
and added words are tolerated, except in what tells a license from others:
its name, its version and conditions such as NC, SA or ND.  A notice whose
sentence denies it ("not licensed under ...") is none.  Of several licenses
in one SPDX line the first is reported.

Words are runs of letters and digits, lower-cased.  Templates can overlap in a
text; each is reported once per region.  A null or empty text holds none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, texts

GRAM = 3
WINDOW = 2
# Words by which a region may drift from its template, at least and as a share of the template.
MIN_BAND = 4
BAND_SHARE = 0.1
MIN_COVERAGE = 0.8
# Words before a notice that can deny it.
DENIAL_WORDS = 3

# A run of letters and digits, or a version number along with the "version" or "v" before it.
_WORD = re.compile(r"(?:(?:version|v)[\W_]{0,12})?[0-9]++(?:\.[0-9]+)*+(?![^\W_])|[^\W_]+(?:\.[0-9]+)*", re.I)
_VERSION = re.compile(r"(?:version|v)?[\W_]*([0-9]+(?:\.[0-9]+)*?)(?:\.0)*")

# Words that make another license of the one named after them.
QUALIFIERS = frozenset("affero lesser library modified".split())

# How a notice leads up to the name of its license.
LEADS = ("Licensed under", "Licensed under the", "Released under the", "This work is licensed under the",
         "This work is licensed under a", "Distributed under the terms of the", "Available under the")

# What denies the license named after it.
_DENIAL = re.compile(r"\b(?:not(?!\s+only\b)|cannot|never|neither|nor|no\s+longer)\b|n['\u2019]t\b", re.I)
_SENTENCE_END = re.compile(r"[.!?;]\s|\n\s*\n")


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    """The notices that the GNU licenses ask for: this version or later, and this version only."""
    start = "is free software: you can redistribute it and/or modify it under the terms of"
    by = "as published by the Free Software Foundation"
    return (
        f"This program {start} the {{GNU {kind} Public License}} {by}, {{either version {version}}} of the License, or "
        "(at your option) any later version.",
        f"This program {start} the {{GNU {kind} Public License, version {version}}}, {by}.",
        f"This program {start} {{version {version} of the GNU {kind} Public License}} {by}.",
    )


_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
              "that the following conditions are met:")
_BSD_COPIES = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer. {Redistributions in binary form} must reproduce the above copyright notice, this "
               "list of conditions and the following disclaimer in the documentation and/or other materials provided "
               "with the distribution.")
_BSD_ADVERTISING = ("All {advertising materials} mentioning features or use of this software must display the following "
                    "acknowledgement: This product includes software developed by the organization.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to "
              "{endorse or promote products} derived from this software without specific prior written permission.")

# License notices by SPDX name, each as its licence asks for it to be written.  What is in braces tells the license
# from others and must stand in a text word by word.
WORDINGS = {
    "MIT": (
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": _gnu("General", "3"),
    "GPL-2.0": _gnu("General", "2"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-2.0": _gnu("Library General", "2"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you may "
        "not use this file except in compliance with the License.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License "
        "2.0} which is available at",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License "
        "v1.0} which accompanies this distribution",
    ),
    "BSD-2-Clause": (f"{_BSD_START} {_BSD_COPIES}",),
    "BSD-3-Clause": (f"{_BSD_START} {_BSD_COPIES} {_BSD_NAMES}",),
    "BSD-4-Clause": (f"{_BSD_START} {_BSD_COPIES} {_BSD_ADVERTISING} {_BSD_NAMES}",),
    # All of the family begin so; the conditions that would tell which one it is are missing.
    "LicenseRef-BSD": (_BSD_START,),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSL-1.0": ("Distributed under the {Boost Software License, Version 1.0}.",),
    "Unlicense": ("This is free and unencumbered software released into the {public domain}.",),
    "CC0-1.0": ("This work is dedicated to the public domain under {CC0 1.0}.",),
}

# The titles above the full texts, with their dates.
TITLES = {
    "Apache-2.0": "{Apache License Version 2.0}, January 2004",
    "GPL-3.0": "{GNU General Public License Version 3}, 29 June 2007",
    "GPL-2.0": "{GNU General Public License Version 2}, June 1991",
    "LGPL-3.0": "{GNU Lesser General Public License Version 3}, 29 June 2007",
    "LGPL-2.1": "{GNU Lesser General Public License Version 2.1}, February 1999",
    "LGPL-2.0": "{GNU Library General Public License Version 2}, June 1991",
    "AGPL-3.0": "{GNU Affero General Public License Version 3}, 19 November 2007",
}

# What licenses are called after one of LEADS.
NAMES = {
    "MIT": ("MIT License",),
    "MIT-0": ("MIT No Attribution License", "MIT-0 License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "MPL 1.1"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "EPL 2.0"),
    "EPL-1.0": ("Eclipse Public License, version 1.0", "EPL 1.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "ISC": ("ISC License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0",),
}
for _name, _kind, _short in (("GPL-3.0", "General", "GPL"), ("GPL-2.0", "General", "GPL"),
                             ("LGPL-3.0", "Lesser General", "LGPL"), ("LGPL-2.1", "Lesser General", "LGPL"),
                             ("LGPL-2.0", "Library General", "LGPL"), ("AGPL-3.0", "Affero General", "AGPL")):
    _number = _name.split("-")[1]
    _called = f"{_short} {_number}", f"GNU {_short} {_number}", _kind.replace("General", f"GPL {_number}")
    NAMES[_name] = (f"GNU {_kind} Public License, version {_number}", *dict.fromkeys(_called),
                    f"{_short}v{_number.removesuffix('.0')}")
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _number, _scope in (("4.0", "International"), ("3.0", "Unported")):
        NAMES[f"CC-{_short}-{_number}"] = (f"CC {_short} {_number}", f"Creative Commons {_long} {_number}",
                                           f"Creative Commons {_long} {_number} {_scope} License")



def _wordings(name: str) -> Iterator[str]:
    """All notices of one license: its own, its title, its SPDX line and its names after each lead."""
    yield from WORDINGS.get(name, ())
    if name in TITLES:
        yield TITLES[name]
    if not name.startswith("LicenseRef-"):
        yield f"SPDX-License-Identifier: {{{name}}}"
    for called in NAMES.get(name, ()):
        yield from (f"{lead} {{{called}}}." for lead in LEADS)


TEMPLATES = {name: tuple(_wordings(name)) for name in dict.fromkeys([*WORDINGS, *NAMES])}


@dataclass(frozen=True)
class Notice:
    license: str
    start: int
    end: int
    coverage: float


def _plain(word: str) -> str:
    """A word as it is compared: lower-cased, a version as its bare number without ".0" at the end."""
    word = word.lower()
    if word[-1] > "9":
        return "license" if word == "licence" else word
    version = _VERSION.fullmatch(word)
    return version[1] if version else word


def plain_words(text: str) -> list[str]:
    return [_plain(word) for word in _WORD.findall(text)]


def names_license(marks: list[list[str]], words: list[str]) -> bool:
    """Whether all of ``marks`` stand in ``words`` in order, each without a gap and without a qualifier before it."""
    at = 0
    for mark in marks:
        while words[at:at + len(mark)] != mark or (at and words[at - 1] in QUALIFIERS):
            at += 1
            if at + len(mark) > len(words):
                return False
        at += len(mark)
    return True


def is_denied(before: str) -> bool:
    """Whether the sentence that leads up to the name of a license says that it does not apply."""
    return bool(_DENIAL.search(_SENTENCE_END.split(before)[-1]))


def grams(words: list[str]) -> list[tuple[str, ...]]:
    """Every run of GRAM words, or the whole of a shorter text."""
    if len(words) < GRAM:
        return [tuple(words)] if words else []
    return list(zip(*(words[i:] for i in range(GRAM))))


def is_kept(all_grams: list[tuple[str, ...]], place: int) -> bool:
    """Whether winnowing keeps a gram: it is the smallest of some window, the last one on ties."""
    last_window = max(len(all_grams) - WINDOW, 0)
    return any(place == min(range(i, min(i + WINDOW, len(all_grams))), key=lambda j: (all_grams[j], -j))
               for i in range(max(place - WINDOW + 1, 0), min(place, last_window) + 1))


def align(template: list[str], words: list[str], shift: int, band: int) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``words``, and the first and last place used.

    Word i of the template may only meet places within ``band`` of ``i + shift``.
    """
    # Per place in the band: words matched, then first and last place, so far.
    width = 2 * band + 1
    before = [(0, -1, -1)] * (width + 1)
    for i, word in enumerate(template):
        row = [(0, -1, -1)] * (width + 1)
        for k in range(width):
            place = i + shift - band + k
            # The template word is left out, or the text's word is.
            best = max(before[k + 1], row[k - 1] if k else (0, -1, -1), key=lambda cell: cell[0])
            if 0 <= place < len(words) and words[place] == word and before[k][0] + 1 > best[0]:
                found, first, _ = before[k]
                best = (found + 1, place if first < 0 else first, place)
            row[k] = best
        before = row
    return max(before, key=lambda cell: cell[0])


class NoticeFinder:
    """The inverted index of a set of templates."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]]):
        # What is in braces are the odd parts.
        self.templates = [(name, plain_words(text), [plain_words(mark) for mark in re.split("[{}]", text)[1::2]])
                          for name, wordings in templates.items() for text in wordings]
        self.index = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            # Every gram of a template is listed, as the windows of a document may choose any of them.
            for i, gram in enumerate(grams(words)):
                self.index[gram].append((number, i))

    def find(self, text: str) -> list[Notice]:
        """The notices of a text by place; of two that overlap, the one that matches more words."""
        words = plain_words(text)
        all_grams = grams(words)
        regions = defaultdict(list)
        for place in [k for k, gram in enumerate(all_grams) if gram in self.index]:
            if is_kept(all_grams, place):
                for number, i in self.index[all_grams[place]]:
                    regions[number].append(place - i)
        if not regions:
            return []
        spans = [match.span() for match in _WORD.finditer(text)]
        found = []
        for number, shifts in regions.items():
            name, template, marks = self.templates[number]
            band = max(MIN_BAND, round(BAND_SHARE * len(template)))
            last = None
            for shift in sorted(shifts):
                if last is not None and shift - last <= band:
                    continue
                last = shift
                # Aligning costs more than looking for the name.
                if not names_license(marks, words[max(shift - band, 0):shift + len(template) + band]):
                    continue
                matched, a, b = align(template, words, shift, band)
                if matched >= MIN_COVERAGE * len(template) and names_license(marks, words[max(a - 1, 0):b + 1]):
                    if marks:
                        name_at = next(i for i in range(max(a - 1, 0), b + 1) if words[i:i + len(marks[0])] == marks[0])
                        if is_denied(text[spans[max(a - DENIAL_WORDS, 0)][0]:spans[name_at][0]]):
                            continue
                    found.append((matched, Notice(name, spans[a][0], spans[b][1], matched / len(template))))
        kept: list[Notice] = []
        for _, notice in sorted(found, key=lambda f: (-f[0], -f[1].coverage, f[1].start, f[1].license)):
            if all(notice.end <= other.start or notice.start >= other.end for other in kept):
                kept.append(notice)
        return sorted(kept, key=lambda notice: notice.start)


def license_notices(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Per document: its notices as (license, start, end, coverage); code points, end exclusive."""
    finder = NoticeFinder(templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "notices": [
                [vars(notice) for notice in finder.find(text)] for text in batch["text"]]})

    return texts(docs).mapInPandas(
        scan, "doc_id long, notices array<struct<license:string,start:int,end:int,coverage:double>>")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with the number of its license notices and the notices."""
    return license_notices(read_table(spark, folder, "documents")).select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"), "notices")
