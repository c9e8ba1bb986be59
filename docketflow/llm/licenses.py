"""Licence notices in texts: winnowed fingerprints find them, a banded alignment measures them.

Templates are cut into three-word shingles; of every two neighbouring shingles the smaller hash is
kept in an inverted index.  Any four words that a text shares with a template hit it.  From
each hit the template is aligned with the words around it, within a band of a few words.
"""

from __future__ import annotations

from collections import Counter
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docketflow.llm.words import Chunk, chunks

WORDS, WINDOW, BAND = 3, 2, 4
COVERAGE = 0.8
# Notices by which works declare their licence: SPDX identifier and wording.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
# ASCII characters other than letters and digits separate words.
_SPACE = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def _words(text: str) -> Chunk:
    return next(chunks(pa.array([text]), lower=True, space=_SPACE))


class Index:
    """Shingle hash to the (template, first word) places it was winnowed from."""

    def __init__(self, templates):
        self.templates = [(name, _words(text).hash) for name, text in templates]
        # a word that few templates have says more about which licence it is
        have = Counter(int(w) for _, words in self.templates for w in set(words.tolist()))
        self.weights = [np.array([1 / have[int(w)] for w in words]) for _, words in self.templates]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for t, (_, text) in enumerate(templates):
            at, grams = _words(text).grams(WORDS)
            picked = {i + int(np.argmin(grams[i:i + WINDOW])) for i in range(max(1, len(grams) - WINDOW + 1))} if len(grams) else set()
            for i in picked:
                self.places.setdefault(int(grams[i]), []).append((t, int(at[i])))
        self.hashes = np.array(sorted(self.places), np.uint64)


def align(template: np.ndarray, weights: np.ndarray, words: np.ndarray, shift: int) -> tuple[float, int, int]:
    """(weight, first, last word) of the heaviest common subsequence near the diagonal ``shift``."""
    best: dict[int, tuple[float, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[float, int, int]] = {}
        for j in range(i + shift - BAND, i + shift + BAND + 1):
            options = [best.get(j, (0, -1, -1)), row.get(j - 1, (0, -1, -1))]
            if 0 <= j < len(words) and words[j] == word:
                n, first, _ = best.get(j - 1, (0, -1, -1))
                options.append((n + weights[i], first if n else j, j))
            row[j] = max(options, key=lambda o: (o[0], -(o[2] - o[1])))
        best = row
    return max(best.values())


def scan(chunk: Chunk, index: Index, coverage: float) -> list[tuple]:
    """(row, licence, coverage, start, end) of the notices in a chunk; places are bytes of the row."""
    at, grams = chunk.grams(WORDS)
    place = np.searchsorted(index.hashes, grams)
    hits = np.flatnonzero(np.append(index.hashes, np.uint64(0))[place] == grams) if len(index.hashes) else []
    found: list[tuple] = []
    tried = set()
    for h in hits:
        row = int(chunk.row[at[h]])
        low, high = int(chunk.first_word[row]), int(chunk.first_word[row + 1])
        for t, first in index.places[int(grams[h])]:
            shift = int(at[h]) - first - low
            if (row, t, shift) in tried:
                continue
            tried.add((row, t, shift))
            name, template = index.templates[t]
            begin = max(0, shift - BAND)
            weights = index.weights[t]
            matched, a, b = align(template, weights, chunk.hash[low + begin:min(high, low + shift + len(template) + BAND + 1)], shift - begin)
            if matched >= coverage * weights.sum():
                offset = int(chunk.ends[row - 1]) if row else 0
                a, b = int(chunk.start[low + begin + a]) - offset, int(chunk.stop[low + begin + b]) - offset
                found.append((row, name, min(1.0, matched / weights.sum()), a, b))
    # of notices that overlap the one with the greater coverage stands, then the longer one
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda f: (f[0], -f[2], f[3] - f[4], f[3], f[1])):
        if not any(notice[3] < k[4] and k[3] < notice[4] for k in takewhile(lambda k: k[0] == notice[0], reversed(kept))):
            kept.append(notice)
    return kept


def find_licenses(docs: DataFrame, templates=TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Every licence notice in the texts: doc_id, license, coverage, start, end.

    Coverage is the matched share of the template's words, each weighted by how few templates have it.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  ``start`` and ``end`` count characters.
    Texts without a notice, null ones among them, give no row; repeated rows give their notices each.
    """
    index = docs.sparkSession.sparkContext.broadcast(Index(templates))

    def run(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=True, space=_SPACE):
                rows = []
                for row, name, share, a, b in scan(chunk, index.value, coverage):
                    begin = int(chunk.ends[row - 1]) if row else 0
                    characters = lambda n: len(chunk.data[begin:begin + n].tobytes().decode())
                    rows.append((batch.column(0)[chunk.first_row + row].as_py(), name, share, characters(a), characters(b)))
                if rows:
                    types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "license", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, license string, coverage double, start long, end long")
