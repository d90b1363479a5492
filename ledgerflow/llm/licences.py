"""Licence scans by conditional compression.

Blocks of text that speak of licensing are compressed with each licence template as a zstandard
raw dictionary. The template that shrinks a block most is its likely licence; an exact comparison
of the words then confirms it and lists what differs.

Null and empty texts have no licence. Every occurrence counts, repeated ones too; among equally
good templates the one that sorts first wins."""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame

from .spans import scan_documents

# Notices by which texts and source files state their licence, under SPDX identifiers.
TEMPLATES = {
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "AGPL-3.0 short": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    "Apache-2.0 short": "Licensed under the Apache License, Version 2.0.",
    "Apache short": "Released under the Apache License.",
    "BSD short": "Released under the BSD License.",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "BSD-2-Clause short": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "BSD-3-Clause short": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSD-3-Clause named": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-NC-4.0 short": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-SA-4.0 short": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-2.0 short": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-3.0 short": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.0": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "LGPL-2.1 short": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    "LGPL-3.0 short": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.',
    "MIT short": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "Proprietary": "All rights reserved.",
}
HINT = re.compile(r"licen[sc]e|redistribut|permission|rights reserved|copyright", re.IGNORECASE)
WORDS = re.compile(r"v(?=[0-9])|[a-z0-9]+(?:[.-][a-z0-9]+)*")
# Words that tell licences apart; they and the versions after them must be the template's own.
NAMES = frozenset(
    "gnu affero lesser general public gpl lgpl agpl apache bsd bsd-style 2-clause 3-clause 4-clause mit isc mozilla mpl eclipse boost artistic "
    "cc cc0 creative commons attribution noncommercial sharealike noderivatives noderivs by-nc by-sa by-nd by-nc-sa by-nc-nd attribution-noncommercial "
    "attribution-sharealike attribution-noderivatives attribution-noncommercial-sharealike attribution-noncommercial-noderivatives endorse promote".split()
)
BEFORE_VERSION = NAMES | frozenset("version v license licence by".split())
VERSION = re.compile(r"[0-9]+(?:\.[0-9]+)*")
FOUND = "array<struct<licence:string,start:int,end:int,difference:int,changes:array<string>>>"
MOST_DIFFERENCE = 0.25
NEAR_LINES = 3
# Templates are compared word by word in steps of so many, those with the largest reductions first.
RANKED = 6


@lru_cache(maxsize=1)
def compressors() -> dict[str, tuple[zstandard.ZstdCompressor, list[str]]]:
    """A compressor for each template, which is its raw dictionary, and the template's words."""
    raw = zstandard.DICT_TYPE_RAWCONTENT
    return {
        name: (zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=raw), write_content_size=False), WORDS.findall(text.lower()))
        for name, text in TEMPLATES.items()
    }


def candidate_blocks(text: str) -> list[tuple[int, int]]:
    """Stretches of whole lines that may state a licence: hinting lines, joined across at most
    ``NEAR_LINES`` others, as a wrapped notice doesn't hint in every line."""
    blocks: list[tuple[int, int]] = []
    for m in HINT.finditer(text):
        if blocks and m.start() < blocks[-1][1]:
            continue
        start, end = text.rfind("\n", 0, m.start()) + 1, text.find("\n", m.end())
        end = len(text) if end < 0 else end
        if blocks and text.count("\n", blocks[-1][1], start) <= NEAR_LINES + 1:
            blocks[-1] = (blocks[-1][0], end)
        else:
            blocks.append((start, end))
    return blocks


def naming_words(words: list[str]) -> list[str]:
    """The words that name a licence and its version; ``3.0`` counts as ``3``."""
    return [w.removesuffix(".0") for i, w in enumerate(words) if w in NAMES or (i and (words[i - 1] == "gnu" or (VERSION.fullmatch(w) and words[i - 1] in BEFORE_VERSION)))]


def closest_part(words: list[tuple[str, int, int]], template: list[str]) -> tuple[int, int, list[str], int]:
    """Where the template's wording lies in a block: start, end, what differs, and by how many words.

    Where the words that name the licence differ, all of the template counts as different."""
    matcher = SequenceMatcher(None, [w for w, _, _ in words], template, autojunk=False)
    matches = [m for m in matcher.get_matching_blocks() if m.size]
    if not matches:
        return 0, 0, [], len(template)
    # The stretch around the longest match that is no longer than the template allows.
    longest = max(matches, key=lambda m: m.size)
    first, last = max(0, longest.a - longest.b), min(len(words), longest.a - longest.b + len(template))
    part = [w for w, _, _ in words[first:last]]
    named = naming_words(template)
    if naming_words(part) != named:
        # Added or missing words move the ends of the notice: take it from its first to its last matching word.
        slack = int(MOST_DIFFERENCE * len(template))
        near = [m for m in matches if m.a >= first - slack and m.a + m.size <= last + slack]
        first, last = min((m.a for m in near), default=first), max((m.a + m.size for m in near), default=last)
        part = [w for w, _, _ in words[first:last]]
        if naming_words(part) != named:
            return 0, 0, [], len(template)
    codes = [c for c in SequenceMatcher(None, part, template, autojunk=False).get_opcodes() if c[0] != "equal"]
    changes = [f"{' '.join(part[a:b])} -> {' '.join(template[c:d])}" for _, a, b, c, d in codes]
    return words[first][1], words[last - 1][2], changes, sum(max(b - a, d - c) for _, a, b, c, d in codes)


def best_licence(text: str, start: int, end: int) -> tuple[str, int, int, int, list[str]] | None:
    """The licence that fits a stretch of text best, if any."""
    block = text[start:end].lower()
    if not HINT.search(block):
        return None
    words = [(m[0], start + m.start(), start + m.end()) for m in WORDS.finditer(block)]
    raw = block.encode()
    alone = len(zstandard.ZstdCompressor(level=3, write_content_size=False).compress(raw))
    saved = {name: alone - len(c.compress(raw)) for name, (c, _) in compressors().items()}
    present = {w for w, _, _ in words}
    best = None
    for i, name in enumerate(sorted(saved, key=lambda n: (-saved[n], n))):
        if best and i % RANKED == 0:
            break
        template = compressors()[name][1]
        if sum(w not in present for w in template) > MOST_DIFFERENCE * len(template):
            continue
        a, b, changes, difference = closest_part(words, template)
        if difference <= MOST_DIFFERENCE * len(template):
            # A notice that names more, such as a version, is the fuller reading of the same words.
            found = (-len(naming_words(template)), difference / len(template), -len(template), name, a, b, difference, changes)
            best = min(best or found, found)
    if not best:
        return None
    _, _, _, name, a, b, difference, changes = best
    return name.removesuffix(" short").removesuffix(" named"), a, b, difference, changes


def find_in_stretch(text: str, start: int, end: int) -> list[tuple[str, int, int, int, list[str]]]:
    """The best licence of a stretch, and those of the text before and after it."""
    found, left = [], [(start, end)]
    while left:
        start, end = left.pop()
        best = best_licence(text, start, end)
        if best:
            found.append(best)
            left += [(start, best[1]), (best[2], end)]
    return sorted(found, key=lambda f: f[1:3])


def find_in_block(text: str, start: int, end: int) -> list[tuple[str, int, int, int, list[str]]]:
    """All licences of a block, in order.

    A long block is searched in overlapping windows, so the work grows with its length. A notice that
    begins in the overlap may go on behind the window and is left to the next one."""
    overlap = 2 * max(map(len, TEMPLATES.values()))
    found = []
    while end - start > 3 * overlap:
        border = start + 2 * overlap
        window = [f for f in find_in_stretch(text, start, start + 3 * overlap) if f[1] < border]
        found += window
        start = max([border, *(f[2] for f in window)])
    return found + find_in_stretch(text, start, end)


def find_licences(text: str) -> list[tuple[str, int, int, int, list[str]]]:
    """Licences stated in one text: name, start, end, number of differing words and the changes."""
    return [found for start, end in candidate_blocks(text) for found in find_in_block(text, start, end)]


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of every whole text: ``id_col`` and ``spans`` of ``(licence, start, end, difference, changes)``."""
    return scan_documents(docs, id_col, text_col, find_licences, FOUND)
