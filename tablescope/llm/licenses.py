"""Finding licence notices in texts by MinHash bands over word windows.

Every template is a set of five-word shingles. Texts are read in overlapping
windows a little longer than the template; a window whose MinHash values agree
with the template's in any band is compared with it shingle by shingle. A
notice always lies whole in some window of which it is at least two thirds;
`BANDS` bands of `ROWS` values retrieve a window of similarity s with
probability 1 - (1 - s**2)**10: 0.997 at two thirds, over 0.9999 at 0.8.
Only the surroundings of shingles that some template has are cut into windows.

Notices of related licences share most of their words. Where matches overlap,
the one whose template is contained most fully is reported.

Tags such as `SPDX-License-Identifier: MIT` are too short for shingles. They
have a fixed form and are read as they stand.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.words import PUNCTUATION, by_slices, located_words, mix, shingle_hashes, text_bytes

WIDTH = 5
BANDS, ROWS = 10, 2
SHINGLES_AT_ONCE = 1 << 16
LEAST_CONTAINMENT = 0.8
MATCHES = "array<struct<license string, start bigint, end bigint, containment double>>"

#: What licences are called in sentences such as "licensed under the MIT License"; names without a version stand for any other version.
NAMES = {
    "MIT": ["the MIT License", "the Expat License", "an MIT License", "MIT License"],
    "ISC": ["the ISC License", "an ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache License v2.0", "the Apache 2.0 License", "Apache License 2.0", "Apache License, Version 2.0"],
    "Apache": ["the Apache License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "the BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License", "the BSD 3-Clause \"New\" or \"Revised\" License"],
    "BSD": ["the BSD License", "a BSD License", "a BSD-style License"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License v2.0", "the MPL 2.0"],
    "MPL": ["the Mozilla Public License"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0", "the EPL 2.0"],
    "EPL-1.0": ["the Eclipse Public License 1.0", "the Eclipse Public License, version 1.0", "the Eclipse Public License v1.0", "the EPL 1.0"],
    "EPL": ["the Eclipse Public License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal", "a CC0 1.0 Universal", "the Creative Commons Zero", "the CC0 license"],
}
for _family, _titles, _versions in [
    ("GPL", ["GNU General Public License", "GNU GPL", "GPL"], ["2", "3"]),
    ("LGPL", ["GNU Lesser General Public License", "GNU LGPL", "LGPL"], ["2.1", "3"]),
    ("AGPL", ["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3"]),
]:
    NAMES[_family] = [f"the {title}" for title in _titles]
    for _v in _versions:
        _id = f"{_family}-{_v}" if "." in _v else f"{_family}-{_v}.0"
        _forms = [f"the {title}{between}{_v}{end}" for title in _titles for between in (", version ", " v", " ") for end in (["", ".0"] if "." not in _v else [""])]
        NAMES[_id] = [*_forms, f"the {_family}v{_v}", f"the {_family}v{_v} license"]
        NAMES[f"{_id}-or-later"] = [f"{form}{later}" for form in _forms for later in (" or later", " or any later version", " or (at your option) any later version")]
for _terms, _title in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    NAMES[f"CC-{_terms}"] = [f"{article} Creative Commons {_title}" for article in ("a", "the")]
    for _v in ("4.0", "3.0"):
        _kind = "International" if _v == "4.0" else "Unported"
        NAMES[f"CC-{_terms}-{_v}"] = [f"CC {_terms} {_v}", f"CC-{_terms} {_v} license", *(f"{article} Creative Commons {_title} {_v}{end}" for article in ("a", "the") for end in ("", f" {_kind} License"))]


def _sentences(name: str) -> list[str]:
    """How texts say that they are under a licence, in at least five words."""
    said = [f"{verb} under {terms}{name}" for verb in ("licensed", "released", "distributed", "available") for terms in ("", "the terms of ")]
    said.append(f"covered by {name}")
    return [s if len(re.findall(r"[A-Za-z0-9]+", s)) >= WIDTH else f"is {s}" for s in said]


_FREE = "as published by the Free Software Foundation"
_MODIFY = "you can redistribute it and/or modify it under the terms of the"

#: Licence notices as authors write them, by SPDX identifier.
NOTICES = [
    *((license, said) for license, names in NAMES.items() for name in names for said in _sentences(name)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("GPL-2.0", f"{_MODIFY} GNU General Public License version 2 {_FREE}."),
    ("GPL-2.0", f"{_MODIFY} GNU General Public License {_FREE}; version 2 of the License."),
    ("GPL-3.0", f"{_MODIFY} GNU General Public License {_FREE}, version 3 of the License."),
    *((license, f"{_MODIFY} GNU {title} General Public License {_FREE}, either version {v} of the License, or (at your option) any later version.")
      for license, title, v in [("LGPL-2.1-or-later", "Lesser", "2.1"), ("LGPL-3.0-or-later", "Lesser", "3"), ("AGPL-3.0-or-later", "Affero", "3")]),
    *((license, f"{_MODIFY} GNU {title} General Public License {_FREE}, version {v} of the License.")
      for license, title, v in [("LGPL-2.1", "Lesser", "2.1"), ("LGPL-3.0", "Lesser", "3"), ("AGPL-3.0", "Affero", "3")]),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]

#: The headings of full licence texts.
TITLES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED"),
]
NOTICES += TITLES

_ID = r"[A-Za-z0-9][A-Za-z0-9.+-]*[A-Za-z0-9+]"
_SPDX_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*(\(*{_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_ID}\)*)*)")
_FIELD = re.compile(rf"^[ \t]*[\"']?[Ll]icen[sc]e[\"']?[ \t]*[:=][ \t]*[\"']?({'|'.join(sorted(map(re.escape, NAMES), key=len, reverse=True))})(?![\w.+-]*\w|[ \t]+\w)", re.MULTILINE)


def license_tags(text: str) -> list[dict]:
    """SPDX tags with their whole expression, and lines such as `License: MIT` that hold a known identifier alone."""
    found = [m for tag in (_SPDX_TAG, _FIELD) for m in tag.finditer(text)]
    return [{"license": m[1], "start": m.start() + len(m[0]) - len(m[0].lstrip()), "end": m.end(), "containment": 1.0} for m in found]


class Scanner:
    """Looks for `templates`, pairs of a name and a text of five words or more."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        words, at, _ = located_words(pa.array([text for _, text in templates], pa.string()), PUNCTUATION)
        if (short := np.flatnonzero(np.diff(at) < WIDTH)).size:
            raise ValueError(f"templates of fewer than {WIDTH} words: {[templates[k] for k in short]}")
        self.sets = [np.unique(shingle_hashes(words[a:b], WIDTH)) for a, b in zip(at[:-1], at[1:], strict=True)]
        self.known = np.unique(np.concatenate(self.sets))
        self.marked = np.zeros(1 << 20, dtype=bool)
        self.marked[self.known & np.uint64(len(self.marked) - 1)] = True
        self.bands = [self._bands([self._values(s, k).min(keepdims=True) for k in range(BANDS * ROWS)]) for s in self.sets]
        #: Templates by the step between windows and the steps in a window, which hold the template at any place.
        self.shapes: dict[tuple[int, int], list[int]] = {}
        for k, s in enumerate(self.sets):
            step = max(1, len(s) // 4)
            self.shapes.setdefault((step, -(-len(s) // step) + (step > 1)), []).append(k)
        #: Per shape and band, the templates by their value.
        self.holders: dict[tuple[int, int], list[dict[int, list[int]]]] = {}
        for shape, templates_of in self.shapes.items():
            by_band: list[dict[int, list[int]]] = [{} for _ in range(BANDS)]
            for k in templates_of:
                for holders, value in zip(by_band, self.bands[k], strict=True):
                    holders.setdefault(int(value[0]), []).append(k)
            self.holders[shape] = by_band

    @staticmethod
    def _values(shingles: np.ndarray, k: int) -> np.ndarray:
        """Another order of all shingles for each k; the high half of a product is random enough."""
        return ((shingles ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)

    @staticmethod
    def _bands(least: list[np.ndarray]) -> list[np.ndarray]:
        return [sum(least[b * ROWS + r].astype(np.uint64) << np.uint64(32 * r) for r in range(ROWS)) for b in range(BANDS)]

    def _surroundings(self, shingles: np.ndarray, reach: int) -> np.ndarray:
        """Places of at most `reach` from a shingle that some template has."""
        hits = np.flatnonzero(self.marked[shingles & np.uint64(len(self.marked) - 1)])
        hits = hits[np.isin(shingles[hits], self.known)]
        if not len(hits):
            return hits
        n = len(shingles)
        opened = np.bincount(np.maximum(hits - reach, 0), minlength=n + 1)
        closed = np.bincount(np.minimum(hits + reach + 1, n), minlength=n + 1)
        return np.flatnonzero(np.cumsum(opened - closed)[:n])

    def _candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(template, first, end) of windows that share a band with a template."""
        found: set[tuple[int, int, int]] = set()
        minima: dict[int, list[np.ndarray]] = {step: [] for step, _ in self.shapes}
        for k in range(BANDS * ROWS):
            values = self._values(shingles, k)
            for step, kept in minima.items():
                kept.append(np.minimum.reduceat(values, np.arange(0, len(values), step)) if step > 1 else values)
        for (step, steps), by_band in self.holders.items():
            n = max(1, len(minima[step][0]) - steps + 1)
            least = []
            for blocks in minima[step]:
                window = blocks[:n]
                for i in range(1, min(steps, len(blocks))):
                    window = np.minimum(window, blocks[i : i + n])
                least.append(window)
            for holders, band in zip(by_band, self._bands(least), strict=True):
                for w in np.flatnonzero(np.isin(band, np.fromiter(holders, np.uint64))):
                    found.update((t, int(w) * step, (int(w) + steps) * step) for t in holders[int(band[w])])
        return found

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Per text the notices it holds, in order; `start` and `end` count code points."""
        words, at, places = located_words(texts, PUNCTUATION)
        data, text_starts = text_bytes(texts)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if len(words) < WIDTH:
            return out
        shingles = shingle_hashes(words, WIDTH)  # those over the border of two texts are never verified
        matches: set[tuple[int, int, int, int, float]] = set()
        overlap = 2 * max(map(len, self.sets))
        near = self._surroundings(shingles, overlap)
        for start in range(0, len(near), SHINGLES_AT_ONCE):
            part = near[start : start + SHINGLES_AT_ONCE + overlap]
            for t, first, end in self._candidates(shingles[part]):
                self._verify(t, int(part[first]), int(part[min(end, len(part)) - 1]) + 1, shingles, at, matches)
        for t, first, last, row, share in self._best(matches):
            begin = int(text_starts[row])
            upto = int(places[last + WIDTH]) if last + WIDTH < at[row + 1] else int(text_starts[row + 1])
            before = data[begin : places[first]].tobytes().decode()
            inside = data[places[first] : upto].tobytes().decode().rstrip()
            out[row].append({"license": self.names[t], "start": len(before), "end": len(before) + len(inside), "containment": share})
        return out

    def _best(self, matches: set[tuple[int, int, int, int, float]]) -> list[tuple[int, int, int, int, float]]:
        """(template, first, last, text, containment) in order; of overlapping matches the fullest, then that of the longest template."""
        kept: list[tuple[int, int, int, int, float]] = []
        for m in sorted(matches, key=lambda m: (-m[4], -len(self.sets[m[0]]), m[2] - m[1], m)):
            k = bisect.bisect(kept, m[1], key=lambda other: other[1])
            if (k == 0 or kept[k - 1][2] + WIDTH <= m[1] or kept[k - 1][3] != m[3]) and (k == len(kept) or m[2] + WIDTH <= kept[k][1] or kept[k][3] != m[3]):
                kept.insert(k, m)
        return kept

    @staticmethod
    def _tight(hits: np.ndarray, found: np.ndarray) -> tuple[int, int]:
        """The first and last place of a notice, without shingles of a neighbour that repeat its own."""
        def from_left(ids: np.ndarray) -> int:
            return int(np.unique(ids, return_index=True)[1].max()) + 1

        end = from_left(found)
        begin = end - from_left(found[:end][::-1])
        start = len(found) - from_left(found[::-1])
        stop = start + from_left(found[start:])
        return min(((int(hits[a]), int(hits[b - 1])) for a, b in ((begin, end), (start, stop))), key=lambda s: s[1] - s[0])

    def _verify(self, t: int, first: int, end: int, shingles: np.ndarray, at: np.ndarray, matches: set) -> None:
        """Compare a window with its template in each text that it touches."""
        row = int(np.searchsorted(at, first, side="right")) - 1
        while row < len(at) - 1 and at[row] < end:
            a, b = max(first, int(at[row])), min(end, int(at[row + 1]) - WIDTH + 1)
            if a < b:
                hits = np.flatnonzero(np.isin(shingles[a:b], self.sets[t])) + a
                share = len(np.unique(shingles[hits])) / len(self.sets[t])
                if share >= LEAST_CONTAINMENT:
                    matches.add((t, *self._tight(hits, shingles[hits]), row, share))
            row += 1


@functools.lru_cache(maxsize=4)
def _scanner(templates: tuple[tuple[str, str], ...] | None) -> Scanner:
    return Scanner(NOTICES if templates is None else list(templates))


def license_notices(text: str | Column, templates: list[tuple[str, str]] | None = None) -> Column:
    """An array column of the type `MATCHES`; empty for null and for texts without a notice. Tags are read only without `templates`."""
    looked_for = None if templates is None else tuple(templates)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())]))
        scanner = _scanner(looked_for)

        def read(texts: pa.Array) -> pa.Array:
            found = scanner.scan(texts)
            if looked_for is None:
                for k in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[Ll]icen[sc]e[\\w-]*[\"']?[ \\t]*[:=]|SPDX-License-Identifier:"), False)):
                    found[k] = sorted(found[k] + license_tags(texts[int(k)].as_py()), key=lambda m: (m["start"], m["end"]))
            return pa.array(found, kind)

        for texts in batches:
            yield by_slices(read, texts)

    return F.arrow_udf(run, MATCHES)(text)


def with_licenses(docs: DataFrame, text: str = "text", into: str = "licenses", templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """`docs` with the column `into`, which replaces one of the same name."""
    return docs.withColumn(into, license_notices(text, templates))
