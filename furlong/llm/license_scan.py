"""License notices inside documents.

A window as long as a notice slides over a document's word shingles in overlapping steps.
MinHash bands of a window retrieve the notices that it may hold, and the share of the
notice's shingles found there decides, together with the words that tell a license and its
version from similar ones. With 32 bands of one value each, a window that holds
the notice is missed with a chance under 1 in 10^9.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.llm.shingle_join import shingle_hashes
from furlong.llm.tables import prepare_workers

BANDS = 32
SHINGLE = 5
CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

# Public license notices as they commonly stand in files and pages: one wording, or several.
NOTICES: dict[str, str | list[str]] = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 (header)": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the'
        " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable"
        ' law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES'
        " OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "MIT (grant)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        ' files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,'
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met"
    ),
    "BSD-2-Clause (text)": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT"
        ' HOLDERS AND CONTRIBUTORS "AS IS"'
    ),
    "BSD-3-Clause (text)": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission"
    ),
    "ISC (grant)": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "MPL-2.0 (header)": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "Licensed under CC0 1.0", "has waived all copyright and related or neighboring rights to"],
}
# Words that must stand in a notice, without punctuation, where similar licenses or versions share most of the rest.
REQUIRED = {
    "Apache-2.0 (header)": ["apache license version 2 0"],
    "BSD-2-Clause (text)": ["with the distribution this software is provided"],
    "BSD-3-Clause (text)": ["to endorse or promote products"],
    "MPL-2.0 (header)": ["mozilla public license v 2 0"],
}
GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
for name, (kind, version) in GNU.items():
    title = f"GNU {kind} Public License"
    NOTICES[name] = [
        f"This work is licensed under the {title}, version {version}",
        f"licensed under the {title} version {version}",
        f"licensed under the {title} v{version}",
        f"under the terms of the {title} version {version}",
        f"under version {version} of the {title}",
    ]
    NOTICES[f"{name} (header)"] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as"
        f" published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    number = version.replace(".", " ")
    REQUIRED[name] = [title.lower(), f"version {number}|v{number}"]
    REQUIRED[f"{name} (header)"] = [title.lower(), f"version {number}"]
TITLES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
}
for name, titles in TITLES.items():
    NOTICES[name] = [f"{verb} under the {title}" for title in titles for verb in ("Released", "Licensed", "Distributed", "Available")]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for code, title in CREATIVE_COMMONS.items():
    for version, scope in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES[f"CC-{code}-{version}"] = [
            f"This work is licensed under a Creative Commons {title} {version} {scope} License",
            f"Licensed under CC {code} {version}",
        ]


def text_shingles(text: bytes | None) -> np.ndarray:
    """Hashes of the five-word shingles of a UTF-8 text in order; punctuation and case do not matter."""
    return shingle_hashes((text or b"").translate(CLEAN).split(), SHINGLE)


class NoticeFinder:
    def __init__(self, notices: dict[str, str | list[str]], least_share: float):
        self.least_share = least_share
        self.factors = np.random.default_rng(11).integers(0, 1 << 63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
        wordings = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.notices = [(name, np.unique(text_shingles(text.encode()))) for name, text in wordings]
        # Notices of the caller's own have no required words, whatever their names.
        self.required = {
            name: [re.compile(rf" (?:{words}) ".encode()) for words in REQUIRED.get(name, [])] for name, texts in notices.items() if texts == NOTICES.get(name)
        }
        self.bands = [(s[:, None] * self.factors).min(0) for _, s in self.notices]
        # The shingles that have a notice's band values: no window without one of them can match.
        self.keys = [np.unique(s[(s[:, None] * self.factors).argmin(0)]) for _, s in self.notices]
        self.any_key = np.unique(np.concatenate(self.keys))

    def find(self, text: bytes | None) -> list[tuple[str, float, int]]:
        """Name, best share and word position of each notice in a text."""
        shingles = text_shingles(text)
        if not len(shingles):
            return []
        place = np.searchsorted(self.any_key, shingles).clip(max=len(self.any_key) - 1)
        hits = np.flatnonzero(self.any_key[place] == shingles)
        words: list[bytes] = []
        found: dict[str, tuple[float, int]] = {}
        for (name, notice), bands, keys in zip(self.notices, self.bands, self.keys) if len(hits) else ():
            near = hits[np.isin(shingles[hits], keys)]
            if not len(near):
                continue
            size = len(notice)
            step = max(1, size // 4)
            # Windows start at multiples of the step; these contain a hit.
            starts = np.unique(near[:, None] // step * step - step * np.arange(-(-size // step) + 1))
            for start in starts[starts > -size].tolist():
                window = shingles[max(0, start) : start + size]
                if not len(window) or not ((window[:, None] * self.factors).min(0) == bands).any():
                    continue
                first = max(0, start - step)
                wide = shingles[first : start + size + step]
                share = float(np.isin(notice, wide).mean())
                if share < self.least_share or share <= found.get(name, (0.0, 0))[0]:
                    continue
                inside = np.flatnonzero(np.isin(wide, notice)) + first
                if self.required.get(name):
                    words = words or text.translate(CLEAN).split()
                    passage = b" %s " % b" ".join(words[inside[0] : inside[-1] + SHINGLE])
                    if not all(pattern.search(passage) for pattern in self.required[name]):
                        continue
                found[name] = (share, int(inside[0]))
        return [(name, *best) for name, best in found.items()]


def _scan(shared, least_share: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(shared.value, least_share)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            rows = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), texts) for hit in finder.find(text)]
            if rows:
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "license", "share", "at_word"])

    return scan


def find_licenses(docs: DataFrame, notices: dict[str, str | list[str]] | None = None, least_share: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with each license notice in it: ``doc_id``, ``license``, ``share``, ``at_word``.

    A notice counts as found where at least ``least_share`` of its five-word shingles stand
    within a window of its length and a quarter of that on either side; the best window is
    returned, the first of equals. Notices of this module must also hold the words that tell
    their license and version from others. ``notices`` maps names to texts, or to lists of
    wordings. Null, empty and
    short texts hold none. Repeated rows repeat their results; other columns are not read.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(notices or NOTICES)
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        _scan(shared, least_share), "doc_id long, license string, share double, at_word long"
    )
