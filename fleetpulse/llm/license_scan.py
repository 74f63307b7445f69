"""License notices in documents, found by patience alignment with known notices.

A passage of a text is lined up with a notice on the words that occur once in
both. The longest run of such anchors that keeps the order of both sides is
fixed, and the gaps between anchors are lined up in the same way. The share of
the notice's words that found a partner is its coverage.

Words are compared without case and punctuation. A null or empty text has no
notices. Repeated rows are scanned each for itself. Of equally covered passages
the first counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from fleetpulse.llm.rows import map_rows

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
# Notices by license, as they are customarily worded.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction"
    ),
    "all-rights-reserved": "All rights reserved.",
    "BSD-permission": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at"
    ),
    "GPL-2.0-header": _GNU_HEADER.format("", "2"),
    "GPL-3.0-header": _GNU_HEADER.format("", "3"),
    "LGPL-2.1-header": _GNU_HEADER.format("Lesser ", "2.1"),
    "LGPL-3.0-header": _GNU_HEADER.format("Lesser ", "3"),
    "AGPL-3.0-header": _GNU_HEADER.format("Affero ", "3"),
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC-BY-4.0-name": "Creative Commons Attribution 4.0 International",
    "CC-BY-NC-4.0-name": "Creative Commons Attribution-NonCommercial 4.0 International",
    "CC-BY-NC-ND-4.0-name": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    "CC-BY-NC-SA-4.0-name": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    "CC-BY-ND-4.0-name": "Creative Commons Attribution-NoDerivatives 4.0 International",
    "CC-BY-SA-4.0-name": "Creative Commons Attribution-ShareAlike 4.0 International",
    "MIT-heading": "MIT License Copyright (c)",
    "MIT-name": "The MIT License (MIT)",
}
# License ids of the SPDX list that machine-readable tags name.
TAGGED_LICENSES = (
    "0BSD AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-NC-4.0 "
    "CC-BY-SA-4.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1 "
    "LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-2.0 Unlicense Zlib"
).split()
NOTICES |= {f"{name}-tag": f"SPDX-License-Identifier: {name}" for name in TAGGED_LICENSES}
# Ids that say enough without a tag.
NOTICES |= {f"{name}-id": name for name in TAGGED_LICENSES if name.endswith(("-only", "-or-later"))}
# Full texts, by license.
NOTICES |= {f"{path.stem}-text": path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
# What tells a license from its relatives, by the start of a notice's name: each phrase must stand unbroken in the passage.
TELLING = {
    "AGPL-3.0": ("GNU Affero General Public License", "version 3"),
    "Apache-2.0": ("Apache License", "version 2.0"),
    "BSD-3-Clause": ("endorse or promote products",),
    "BSD-permission": ("redistribution and use",),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("GNU General Public License", "version 2"),
    "GPL-3.0": ("GNU General Public License", "version 3"),
    "ISC": ("with or without fee",),
    "LGPL-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "version 3"),
    "MIT": ("MIT License",),
    "MIT-permission": ("deal in the software",),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
    "BSL-1.0": ("Boost Software License", "version 1.0"),
    "MIT-heading": ("MIT License Copyright",),
    "MIT-name": ("MIT License MIT",),
}
# Names, tags and ids must stand there whole, but for the first and last words of a name.
TELLING |= {name: (text.removeprefix("Creative Commons ").removesuffix(" International"),) for name, text in NOTICES.items() if name.startswith("CC-") and name.endswith("-name")}
TELLING |= {name: (text,) for name, text in NOTICES.items() if name.endswith(("-tag", "-id"))}
LEAST_COVERAGE = 0.8
# Words foreign to a notice that may stand between two of its words.
LARGEST_GAP = 5

_PUNCTUATION = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().translate(_PUNCTUATION).split() if text else []


def _anchors(text: Sequence[bytes], notice: Sequence[bytes]) -> list[tuple[int, int]]:
    """The longest run in both orders of words that occur once on both sides.

    Where a passage repeats every word of the notice, first occurrences serve.
    """
    in_text, in_notice = Counter(text), Counter(notice)
    once = [word for word, n in in_notice.items() if n == 1 and word in in_text]
    once = [word for word in once if in_text[word] == 1] or once
    pairs = sorted((text.index(word), notice.index(word)) for word in once)
    ends: list[int] = []  # lowest notice position that ends a run of each length
    tails: list[int] = []
    before: list[int] = []
    for i, (_, at) in enumerate(pairs):
        length = bisect_left(ends, at)
        before.append(tails[length - 1] if length else -1)
        ends[length : length + 1] = [at]
        tails[length : length + 1] = [i]
    run, i = [], tails[-1] if tails else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def aligned_words(text: Sequence[bytes], notice: Sequence[bytes]) -> int:
    """Number of the notice's words that patience alignment pairs with words of the text."""
    found, gaps = 0, [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            a, c, found = a + 1, c + 1, found + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d, found = b - 1, d - 1, found + 1
        run = _anchors(text[a:b], notice[c:d]) if a < b and c < d else []
        found += len(run)
        edges = [(-1, -1), *run, (b - a, d - c)]
        if run:
            gaps += [(a + x + 1, a + u, c + y + 1, c + v) for (x, y), (u, v) in zip(edges, edges[1:], strict=False)]
    return found


def _passages(words: Sequence[bytes], notice: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Stretches of the text dense in words of the notice, long ones in overlapping windows of twice its length."""
    own, size = set(notice), len(notice)
    start = last = None
    hits = [i for i, word in enumerate(words) if word in own]
    for i in [*hits, None]:
        if start is not None and (i is None or i - last > LARGEST_GAP + 1):
            for at in range(start, max(start + 1, last + 1 - size), size):
                yield at, min(last + 1, at + 2 * size)
            start = None
        if start is None:
            start = i
        last = i


@cache
def telling_phrases(name: str) -> list[bytes]:
    """Phrases that a passage must hold to count as the notice ``name``, as plain words between spaces."""
    start = max((s for s in TELLING if name == s or name in (f"{s}-header", f"{s}-text")), key=len, default=None)
    return [b" %s " % b" ".join(plain_words(phrase)) for phrase in TELLING.get(start, ())]


def license_of(name: str) -> str:
    """The license that the notice ``name`` stands for."""
    return re.sub("-(header|text|permission|heading|name|tag|id)$", "", name)


def notices_in(text: str | None, notices: Mapping[str, Sequence[bytes]]) -> Iterator[tuple[str, float, int]]:
    """Notice, coverage and word position of every notice that the text covers well enough.

    A tag or id that only begins a longer one there is not reported.
    """
    found = list(_covered(text, notices))
    short = {(at, tuple(notices[name])) for name, _, at in found if name.endswith(("-tag", "-id"))}
    begun = {(at, words[:n]) for at, words in short for n in range(1, len(words))}
    return (one for one in found if (one[2], tuple(notices[one[0]])) not in begun)


def _covered(text: str | None, notices: Mapping[str, Sequence[bytes]]) -> Iterator[tuple[str, float, int]]:
    words = plain_words(text)
    present, joined = set(words), b" %s " % b" ".join(words)
    for license_name, notice in notices.items():
        allowed = (1 - LEAST_COVERAGE) * len(notice)
        telling = telling_phrases(license_name)
        if len(words) < len(notice) - allowed or any(p not in joined for p in telling) or len(set(notice) - present) > allowed:
            continue
        best = max(
            (
                (aligned_words(words[a:b], notice) / len(notice), -a)
                for a, b in _passages(words, notice)
                if all(p in b" %s " % b" ".join(words[a:b]) for p in telling)
            ),
            default=(0, 0),
        )
        if best[0] >= LEAST_COVERAGE:
            yield license_name, best[0], -best[1]


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per document and notice found in it: ``doc_id``, ``license``, ``coverage``, ``first_word``, ``license_id``.

    ``license`` names the notice (``GPL-3.0-header``) and ``license_id`` what it stands for (``GPL-3.0``).
    """
    prepared = {name: plain_words(text) for name, text in sorted(notices.items())}

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            for found in notices_in(text, prepared):
                yield doc_id, *found, license_of(found[0])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), run, f"doc_id {kind}, license string, coverage double, first_word long, license_id string")
