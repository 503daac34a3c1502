import pytest

from churnlens.llm.license_scan import (BSD_KEEP_NOTICE, BSD_NO_ENDORSEMENT, BSD_START, TEMPLATES, aligned, find_notices,
                                        license_notices)


def test_alignment_is_increasing_and_covers_reordered_gaps():
    text = "a b x c d the the e f".split()
    pairs = aligned(text, "a b c the d the e f".split())
    assert all(text[i] == "a b c the d the e f".split()[j] for i, j in pairs)
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert len(pairs) >= 6


def test_finds_notices_anywhere_and_leaves_other_text_alone(documents):
    filler = "the software of the public and the license to copy it under terms " * 300
    rows = license_notices(documents([
        (1, filler + "\nLicensed under the Apache License, Version 2.0.\n" + filler), (2, filler), (3, None), (4, ""),
        (5, "Licensed under CC BY-NC 4.0."), (6, "Released under the MIT License. x\n" * 2),
        (7, "This work is licensed under the GNU general public license, version 3.")])).collect()
    assert {r["doc_id"]: r["licenses"] for r in rows} == {
        1: ["Apache-2.0"], 2: [], 3: [], 4: [], 5: ["CC-BY-NC"], 6: ["MIT"], 7: ["GPL"]}
    assert len(next(r for r in rows if r["doc_id"] == 6)["notices"]) == 2
    assert license_notices(documents([])).count() == 0


@pytest.mark.parametrize("text, name", [
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation", "LGPL"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation", "AGPL"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation", "GPL"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("Licensed under CC0 1.0", "CC0"), ("Licensed under CC BY-SA 4.0", "CC-BY-SA"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA"),
    ("Released under MIT License", "MIT"),  # four of five words
    ("This project uses the MIT license.", "MIT"), ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", "GPL"), ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("SPDX-License-Identifier: Example-1.0", None), ("Licensed under the BSD 2-Clause License", "BSD-2-Clause"),
    ("Distributed under the Boost Software License, Version 1.0. (See the accompanying file)", "BSL-1.0"),
    (BSD_START + "1. " + BSD_KEEP_NOTICE, "BSD-2-Clause"), (BSD_START + BSD_KEEP_NOTICE + BSD_NO_ENDORSEMENT, "BSD-3-Clause"),
    (BSD_START + "you ask first.", "BSD"), (max(TEMPLATES["MIT"], key=len), "MIT"),
    ("This work is licensed under the Example Public License", None)])
def test_each_license_has_its_own_name(text, name):
    assert [n[0] for n in find_notices(f"Some words before. {text} And after.", 0.8)] == ([name] if name else [])


def test_whole_licenses_are_found_in_a_long_document_and_once_each():
    filler = "the software of the public and the license to copy it under terms. " * 2_000
    mit, bsd = max(TEMPLATES["MIT"], key=len), BSD_START + BSD_KEEP_NOTICE + BSD_NO_ENDORSEMENT
    text = filler + mit + filler + bsd + filler
    found = find_notices(text, 0.8)
    assert [n[0] for n in found] == ["MIT", "BSD-3-Clause"]
    # The words that follow repeat some of the license's last ones, so a notice may end a few words later.
    for (*_, start, end), license_text in zip(found, (mit, bsd)):
        assert text[start:].startswith(license_text) and abs(end - start - len(license_text)) < 20


def test_fifty_thousand_notices():
    assert len(find_notices("Released under the MIT License. And so on. " * 50_000, 0.8)) == 50_000


def test_repeated_rows_and_existing_columns(documents):
    docs = documents([(1, "Released under the MIT License."), (1, "Released under the MIT License."), (None, "nothing")])
    rows = license_notices(docs.selectExpr("*", "'old' as licenses", "1 as notices")).collect()
    assert sorted((r["doc_id"] or 0, r["licenses"]) for r in rows) == [(0, []), (1, ["MIT"]), (1, ["MIT"])]
