"""Licence notices in documents.

Every run of GRAM words of a template has a hash; of each WINNOW neighbouring ones, the least is a fingerprint, so any stretch
of GRAM + WINNOW - 1 words that a document has in common with a template holds one. The fingerprints are an inverted index to
templates and places. Where a document meets it, the template is aligned with the words around, within a band of BAND words,
which finds the part of the template that is there and where it stands. Documents stay in their rows: there is no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM, WINNOW, BAND = 3, 3, 12

#: Short notices, and the openings by which the full texts are known.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}

#: A-Z to lower case, ASCII signs to spaces; the length stays.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256))
FOUND = "id long, license string, coverage double, start long, length long"


@dataclass
class Index:
    """Templates as word numbers, and their fingerprints."""

    names: list[str]
    texts: list[str]
    number: dict[bytes, int] = field(init=False)
    words: list[np.ndarray] = field(init=False)

    def __post_init__(self):
        split = [text.encode().translate(PLAIN).split() for text in self.texts]
        self.number = {word: i for i, word in enumerate(sorted({word for words in split for word in words}), 1)}
        self.words = [np.array([self.number[word] for word in words]) for words in split]
        found = set()
        for template, words in enumerate(self.words):
            hashes = grams(words)
            for start in range(max(1, len(hashes) - WINNOW + 1)):
                window = hashes[start : start + WINNOW]
                if len(window):
                    found.add((int(window.min()), template, start + int(window.argmin())))
        rows = sorted(found)
        self.prints = np.array([row[0] for row in rows], np.uint64)
        self.places = [row[1:] for row in rows]

    def scan(self, text: str, least: float) -> Iterator[tuple[str, float, int, int]]:
        """(name, coverage, start, length) of each notice; start and length in characters."""
        raw = text.encode()
        plain = raw.translate(PLAIN)
        words = plain.split()
        columns = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        hashes = grams(columns)
        first = np.searchsorted(self.prints, hashes)
        met = np.flatnonzero(self.prints[np.minimum(first, len(self.prints) - 1)] == hashes)
        if not met.size:
            return
        starts: dict[int, list[int]] = {}
        for at in met.tolist():
            entry = int(first[at])
            while entry < len(self.prints) and self.prints[entry] == hashes[at]:
                template, place = self.places[entry]
                starts.setdefault(template, []).append(at - place)
                entry += 1
        spans = None
        for template, own in starts.items():
            end = 0
            for start in sorted(set(own)):
                if end and start < end:
                    continue  # the alignment before has been here
                matched, low, high = align(self.words[template], columns, start, end)
                if matched < least * len(self.words[template]):
                    continue
                end = high + 1
                spans = spans or [m.span() for m in re.finditer(rb"[^ ]+", plain)]
                begin, stop = spans[low][0], spans[high][1]
                yield self.names[template], matched / len(self.words[template]), len(raw[:begin].decode()), len(raw[begin:stop].decode())


def grams(words: np.ndarray) -> np.ndarray:
    """A hash for each GRAM words in a row; 0 where one of them is in no template."""
    n = max(0, len(words) - GRAM + 1)
    found, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(GRAM):
        part = words[k : k + n]
        found = (found ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(31)
        known &= part > 0
    return np.where(known, found, np.uint64(0))


def align(template: np.ndarray, words: np.ndarray, start: int, least: int = 0) -> tuple[int, int, int]:
    """Most words matched in order within BAND words of the diagonal from `start`, and the first and last place of the match.

    Words before place `least` are left out. Among equal numbers of matches, the shortest stretch wins, then the earliest.
    """
    none = (0, 0, -1)  # matches, minus the length of the stretch, its first place
    row = {}
    best = (0, 0, 0, 0)
    for i, word in enumerate(template.tolist()):
        low = max(least, start + i - BAND)
        now: dict[int, tuple[int, int, int]] = {}
        left = none
        for j, other in enumerate(words[low : max(low, start + i + BAND + 1)].tolist(), low):
            # A state ends at or before place j; its length counts up to the last match.
            here = max(row.get(j, none), left)
            if word == other:
                count, _, first = row.get(j - 1, none)
                first = first if count else j
                here = max(here, (count + 1, first - j, first))
                best = max(best, (count + 1, first - j, -j, first))
            left = now[j] = here
        row = now
    return best[0], best[3], -best[2]


def find_licenses(df: DataFrame, id: str = "doc_id", text: str = "text", templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """(id, license, coverage, start, length) for each notice of which at least the share `least` of the words is there.

    `start` counts characters from 0. A notice that holds a shorter one is reported with it. Null and empty texts have none.
    """
    index = df.sparkSession.sparkContext.broadcast(Index(list(templates), list(templates.values())))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True)
            rows = [(own, *found) for own, page in pairs for found in index.value.scan(page, least)]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], ["id", "license", "coverage", "start", "length"])

    found = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null").mapInArrow(scan, FOUND)
    return found.withColumnRenamed("id", id)
