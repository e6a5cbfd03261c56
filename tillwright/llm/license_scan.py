"""License notices in texts, found as an exact set-similarity join with notice templates.

A template is a set of words.  A text block holds it when the block has at
least nine tenths of them.  Words are ordered by how many documents of the
corpus have them, rarest first.  A block that lacks every word of a template's
prefix (the rarest ones, one more than may be missing) cannot reach the
threshold, so only texts with a prefix word are looked at, and in them only the
words near enough to one to share its block.  Where these are fewer than the
required overlap, nothing is counted; what is left is counted exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.text import map_batches, utf8

THRESHOLD = 0.9
# A block is a run of words this many times as long as the template.
BLOCK_LENGTH = 1.5

# Phrases that name a license outright, with its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Usual wording of license notices. Versions and variants that differ in one word share a label.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution International License"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("ofl", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    ("proprietary", "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential"),
)

# Lower case for A-Z; every other ASCII character but digits and a-z parts words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def license_words(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


@dataclass(frozen=True)
class Template:
    """A notice's words; ``needed`` of them make a match, and one of ``prefix`` is always among those."""

    label: str
    words: frozenset[bytes]
    needed: int
    prefix: frozenset[bytes]
    span: int


def build_templates(frequency: dict[bytes, int], notices: tuple[tuple[str, str], ...] = NOTICES, threshold: float = THRESHOLD) -> list[Template]:
    """Templates with their prefixes under the given document frequencies, ties by word."""
    templates = []
    for label, notice in notices:
        listed = license_words(notice.encode())
        words = sorted(set(listed), key=lambda word: (frequency.get(word, 0), word))
        needed = math.ceil(threshold * len(words))
        templates.append(Template(label, frozenset(words), needed, frozenset(words[: len(words) - needed + 1]), math.ceil(BLOCK_LENGTH * len(listed))))
    return templates


def count_template_words(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> dict[bytes, int]:
    """In how many documents of the corpus each template word occurs."""
    wanted = {word for _, notice in notices for word in license_words(notice.encode())}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch["text"]):
                total.update(wanted.intersection(license_words(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.binary()), "n": pa.array(total.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(word): n for word, n in counts.collect()}


def _near_prefix(words: list[bytes], template: Template) -> list[tuple[int, bytes]]:
    """Positions of the template's words that lie within a block's length of a prefix word, the only ones a block can hold."""
    near, end, before = [], -1, []
    for i, word in enumerate(words):
        if word not in template.words:
            continue
        if word in template.prefix:
            near += [place for place in before if i - place[0] < template.span]
            before, end = [], i + template.span
        if i < end:
            near.append((i, word))
        else:
            before.append((i, word))
    return near


def notice_blocks(words: list[bytes], template: Template) -> list[tuple[int, int, float]]:
    """``(start, end, containment)`` of all blocks that hold the template, in text order and without overlap.

    Fuller blocks are taken first, the first among equals; less full ones come
    from what is left, until no further block reaches the threshold.
    """
    gaps = [places for places in [_near_prefix(words, template)] if len(places) >= template.needed]
    found = []
    for wanted in range(len(template.words), template.needed - 1, -1):
        left = []
        for places in gaps:
            inside: Counter[bytes] = Counter()
            free = first = 0
            for at, (i, word) in enumerate(places):
                inside[word] += 1
                # Words that come again later in the block don't belong to its beginning.
                while i - places[first][0] >= template.span or inside[places[first][1]] > 1:
                    gone = places[first][1]
                    inside[gone] -= 1
                    if not inside[gone]:
                        del inside[gone]
                    first += 1
                if len(inside) == wanted:
                    found.append((places[first][0], i + 1, wanted / len(template.words)))
                    left.append(places[free:first])
                    free = first = at + 1
                    inside.clear()
            left.append(places[free:])
        gaps = [places for places in left if len(places) >= template.needed]
    return sorted(found)


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """``(first word, label)`` of every place where a phrase of ``PHRASES`` stands."""
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in PHRASES.items():
        at = line.find(wanted := b" " + phrase.encode() + b" ")
        word = counted = 0
        while at >= 0:
            word += line.count(b" ", counted, at)
            found.append((word, label))
            counted, at = at, line.find(wanted, at + 1)
    return sorted(found)


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` of every document.

    ``phrases`` are structs ``word, label`` in text order.  ``notices`` hold
    every block that holds a template: ``label, start, end, containment``, with
    word positions from 0 and an exclusive end.  Null and empty texts have no
    words and no notices, an empty table gives an empty result, other columns
    are ignored.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    templates = build_templates(count_template_words(narrow, notices), notices, threshold)
    rare = frozenset().union(*(template.prefix for template in templates))

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        sizes, phrases, blocks = [], [], []
        for text in utf8(batch["text"]):
            words = license_words(text)
            hits = rare.intersection(words)
            found = [(t.label, b) for t in templates if not hits.isdisjoint(t.prefix) for b in notice_blocks(words, t)] if hits else []
            sizes.append(len(words))
            phrases.append([{"word": word, "label": label} for word, label in phrase_places(words)])
            blocks.append([{"label": label, "start": b[0], "end": b[1], "containment": b[2]} for label, b in found])
        phrase = pa.struct([("word", pa.int64()), ("label", pa.string())])
        block = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())])
        return {"doc_id": batch["doc_id"], "n_words": sizes, "phrases": pa.array(phrases, pa.list_(phrase)), "notices": pa.array(blocks, pa.list_(block))}

    return map_batches(
        narrow, convert,
        "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, "
        "notices array<struct<label: string, start: long, end: long, containment: double>>",
    )
