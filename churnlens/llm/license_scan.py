"""Find license notices in documents by patience alignment with templates.

Words that occur once in the text and once in the template are matched first;
the longest increasing subsequence of these matches gives anchors in one order,
and the gaps between neighbouring anchors are aligned in the same way.  The
share of template words that find a partner is the template's coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import text_of

GNU_PROGRAM = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "Public License as published by the Free Software Foundation")
WORK = "This work is licensed under the {} License"
CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} License"

#: Conditions that the texts of several licenses share.
BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met: ")
BSD_KEEP_NOTICE = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                   "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                   "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_NO_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                      "products derived from this software without specific prior written permission. ")
AS_IS = "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "

#: Notices by the license they name, whole texts of short licenses, and sentences that only a long license's own text has.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License", "uses the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
            "this permission notice shall be included in all copies or substantial portions of the Software. " + AS_IS +
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS "
            "BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
            "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Licensed under the Boost Software License",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
                "and transmit the Software, and to prepare derivative works of the Software"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC License", "uses the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL": [WORK.format("GNU General Public"), GNU_PROGRAM.format("General"),
            "The GNU General Public License is a free, copyleft license for software and other kinds of works",
            "permission to link or combine any covered work with a work licensed under version 3 of the GNU Affero General "
            "Public License into a single combined work"],
    "LGPL": [WORK.format("GNU Lesser General Public"), GNU_PROGRAM.format("Lesser General"),
             WORK.format("GNU Library General Public"), GNU_PROGRAM.format("Library General"),
             "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
             "GNU General Public License"],
    "AGPL": [WORK.format("GNU Affero General Public"), GNU_PROGRAM.format("Affero General"),
             "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
             "permission to link or combine any covered work with a work licensed under version 3 of the GNU General Public "
             "License into a single combined work"],
    "GFDL": ["Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
             "Documentation License"],
    "Artistic": ["Licensed under the Artistic License", "Released under the Artistic License",
                 "The intent of this document is to state the conditions under which a Package may be copied, such that the "
                 "Copyright Holder maintains some semblance of artistic control over the development of the package"],
    "MPL": [WORK.format("Mozilla Public"), "Licensed under the Mozilla Public License",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "EPL": [WORK.format("Eclipse Public"), "Licensed under the Eclipse Public License",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "BSD": ["Released under the BSD License", "Licensed under the BSD License", "uses the BSD License", BSD_START],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", BSD_START + BSD_KEEP_NOTICE],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", BSD_START + BSD_KEEP_NOTICE + BSD_NO_ENDORSEMENT],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0": ["Licensed under CC0", "Released under CC0", "Creative Commons CC0 1.0 Universal",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "CC-BY": ["Licensed under CC BY", CREATIVE_COMMONS.format("Attribution")],
    "CC-BY-SA": ["Licensed under CC BY-SA", CREATIVE_COMMONS.format("Attribution-ShareAlike")],
    "CC-BY-ND": ["Licensed under CC BY-ND", CREATIVE_COMMONS.format("Attribution-NoDerivatives"),
                 CREATIVE_COMMONS.format("Attribution-NoDerivs")],
    "CC-BY-NC": ["Licensed under CC BY-NC", CREATIVE_COMMONS.format("Attribution-NonCommercial")],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA", CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-NC-ND": ["Licensed under CC BY-NC-ND", CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives"),
                    CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivs")],
}
#: Identifiers in machine-readable tags, by license.
SPDX = {
    "MIT": ["MIT"], "BSL-1.0": ["BSL-1.0"], "ISC": ["ISC"], "Apache-2.0": ["Apache-2.0"],
    "GPL": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "AGPL": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"], "MPL": ["MPL-1.1", "MPL-2.0"], "EPL": ["EPL-1.0", "EPL-2.0"],
    "BSD-2-Clause": ["BSD-2-Clause"], "BSD-3-Clause": ["BSD-3-Clause"], "Unlicense": ["Unlicense"], "CC0": ["CC0-1.0"],
    "CC-BY": ["CC-BY-4.0"], "CC-BY-SA": ["CC-BY-SA-4.0"],
}
for _license, _identifiers in SPDX.items():
    TEMPLATES[_license] += [f"SPDX-License-Identifier: {i}" for i in _identifiers]

#: Words that tell licenses with otherwise equal notices apart; a notice has all of those in its template.
NAMING = re.compile(r"boost|uses|[23]-clause|mit|isc|bsd|apache|general|lesser|library|affero|mozilla|eclipse|artistic|cc0|by(-\w+)*|attribution(-\w+)*")
WORD = re.compile(r"\w+(?:[.-]\w+)*")


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words, increasing on both sides, found by patience alignment."""
    found, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once, here = Counter(text[a:b]), Counter(template[c:d])
        places = {w: i for i, w in enumerate(text[a:b], a) if once[w] == 1}
        unique = [(places[w], j) for j, w in enumerate(template[c:d], c) if here[w] == 1 and w in places]
        piles, tops, back = [], [], {}
        for pair in unique:
            at = bisect_left(tops, pair[0])
            back[pair] = piles[at - 1] if at else None
            piles[at:at + 1], tops[at:at + 1] = [pair], [pair[0]]
        anchors, pair = [], piles[-1] if piles else None
        while pair:
            anchors.append(pair)
            pair = back[pair]
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *reversed(anchors), (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(found)


def find_notices(text: str, min_coverage: float) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, start, end)`` in characters for each place where a template is covered."""
    spans = [(m.start(), m.end()) for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    where: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        if word in TEMPLATE_WORDS:
            where.setdefault(word, []).append(i)
    found, share = [], Fraction(str(min_coverage))
    for license_id, templates in PREPARED:
        for template, counts, naming in templates:
            if any(template[j] not in where for j in naming):
                continue
            needed = math.ceil(share * len(template))
            spare = len(template) - needed - sum(n for w, n in counts.items() if w not in where)
            if spare < 0:
                continue
            # A covered notice lacks few words, so it holds one of the rarest of them.
            rare = sorted((w for w in counts if w in where), key=lambda w: len(where[w]))
            end = -1
            for at in sorted({i for w in rare[:spare + 1] for i in where[w]}):
                low, high = max(end + 1, at - len(template) - 5), at + len(template) + 5
                pairs = aligned(words[low:high], template) if at > end else []
                if len(pairs) >= needed and naming <= {j for _, j in pairs}:
                    first, end = low + pairs[0][0], low + pairs[-1][0]
                    found.append((len(pairs), (license_id, len(pairs) / len(template), spans[first][0], spans[end][1])))
    # Where notices overlap, the one that explains most words of the text stays.
    kept: list[tuple[str, float, int, int]] = []
    for _, notice in sorted(found, key=lambda f: (-f[0], -f[1][1], f[1])):
        # Those kept are in text order and do not overlap, so only the neighbours can be in the way.
        at = bisect_left(kept, notice[2], key=lambda other: other[2])
        if (not at or kept[at - 1][3] <= notice[2]) and (at == len(kept) or notice[3] <= kept[at][2]):
            kept.insert(at, notice)
    return kept


def prepared(template: str) -> tuple[list[str], Counter, set[int]]:
    """A template's words, their counts and the places of those that name the license."""
    words = [w.lower() for w in WORD.findall(template)]
    return words, Counter(words), {j for j, w in enumerate(words) if NAMING.fullmatch(w)}


PREPARED = [(k, [prepared(t) for t in templates]) for k, templates in TEMPLATES.items()]
TEMPLATE_WORDS = {w for _, templates in PREPARED for words, _, _ in templates for w in words}


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_coverage: float = 0.8) -> DataFrame:
    """The license notices in every whole text.

    Returns one row per input row: ``doc_id``, ``licenses`` (distinct names in
    order of their first notice) and ``notices``, an array of structs with
    ``license``, ``coverage``, ``start`` and ``end`` in characters.  NULL and empty
    texts have none.  Repeated rows each get their own, further columns are ignored,
    and an empty table gives an empty result.
    """
    kind = "array<struct<license:string,coverage:double,start:int,end:int>>"

    @F.pandas_udf(kind)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: [dict(zip(("license", "coverage", "start", "end"), n))
                                          for n in find_notices(text, min_coverage)])

    return (docs.select(F.col(id_col).alias("doc_id"), scan(text_of(text_col)).alias("notices"))
            .select("doc_id", F.array_distinct("notices.license").alias("licenses"), "notices"))
