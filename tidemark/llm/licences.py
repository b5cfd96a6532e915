"""Licence notices found by a positional index of rare words.

The words of all licence templates are weighed by how few documents hold them.
A file's rarest template words are looked up; where their places agree with a
template's, the whole notice is compared at that place, and its key phrase has to
stand there word for word.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices by licence version, each with the phrase that it must hold.
NOTICES = {
    "gpl-3.0": ("this work is licensed under the gnu general public license version 3", "license version 3"),
    "gpl-2.0": ("this work is licensed under the gnu general public license version 2", "license version 2"),
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2"),
    "mit-notice": ("released under the mit license", "the mit license"),
    "cc-by-4.0": ("this work is licensed under cc by 4 0", "cc by 4 0"),
    "cc-by-sa-4.0": ("this work is licensed under cc by sa 4 0", "cc by sa"),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", "cc by nc"),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted",
        "source and binary forms",
    ),
    "mpl-2.0": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license",
    ),
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        "to deal in the software without restriction",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        "granted provided that the above copyright notice",
    ),
    "epl-header": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
        "eclipse public license",
    ),
    "epl-text": (
        "the accompanying program is provided under the terms of this eclipse public license agreement any use "
        "reproduction or distribution of the program constitutes recipient s acceptance of this agreement",
        "this eclipse public license",
    ),
    "gpl-3.0-header": (
        "under the terms of the gnu general public license as published by the free software foundation either "
        "version 3 of the license or at your option any later version",
        "gnu general public license as published by the free software foundation either version 3",
    ),
    "gpl-2.0-header": (
        "under the terms of the gnu general public license as published by the free software foundation either "
        "version 2 of the license or at your option any later version",
        "gnu general public license as published by the free software foundation either version 2",
    ),
    "lgpl-header": (
        "under the terms of the gnu lesser general public license as published by the free software foundation either",
        "gnu lesser general public license",
    ),
    "agpl-header": (
        "under the terms of the gnu affero general public license as published by the free software foundation either",
        "gnu affero general public license",
    ),
    "boost": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
        "any person or organization obtaining a copy",
    ),
    "zlib": (
        "in no event will the authors be held liable for any damages arising from the use of this software permission "
        "is granted to anyone to use this software for any purpose including commercial applications",
        "permission is granted to anyone to use this software",
    ),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
}

#: Rarest words of a notice by which its places are looked up.
RARE_WORDS = 3
#: Share of a notice's weight that has to stand in place.
LEAST_SHARE = 0.7

#: Letters to lower case; ASCII characters other than letters and digits part words.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def _terms(text: str) -> list[bytes]:
    return text.encode().split()


def document_frequencies(docs: DataFrame, words: frozenset[bytes], text_col: str = "text") -> tuple[int, dict]:
    """Number of documents, and of those that hold each of ``words``, over all rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            found[b""] += batch.num_rows
            for text in batch.column(0).to_pylist():
                found.update(words.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"]
        )

    sums = docs.select(text_col).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {bytes(row.word): row.n for row in sums.collect()}
    return counts.pop(b"", 0), counts


class Index:
    """Templates by word and place, with inverse document frequencies as weights."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, tuple[str, str]], total: int, counts: dict):
        self.phrases = [(_terms(p), label) for p, label in phrases.items()]
        self.notices = [(label, _terms(t), _terms(key)) for label, (t, key) in notices.items()]
        listed = [p for p, _ in self.phrases] + [t for _, t, _ in self.notices]
        self.keys = [p for p, _ in self.phrases] + [key for _, _, key in self.notices]
        self.words = frozenset(w for t in listed for w in t)
        self.weight = {w: math.log((total + 2) / (counts.get(w, 0) + 1)) for w in self.words}

    def _starts(self, words: list[bytes], places: dict, phrase: list[bytes]) -> list[int]:
        """Where ``phrase`` stands, looked up by its rarest word."""
        if any(w not in places for w in phrase):
            return []
        at = max(range(len(phrase)), key=lambda i: self.weight[phrase[i]])
        return [p - at for p in places[phrase[at]] if p >= at and words[p - at : p - at + len(phrase)] == phrase]

    def _share(self, words: list[bytes], places: dict, notice: list[bytes], key: list[bytes]) -> float:
        """Largest share of the notice's weight that stands in place around its key phrase."""
        whole = sum(self.weight[w] for w in notice) or 1.0
        known = {w for w in notice if w in places}
        if sum(self.weight[w] for w in notice if w in known) < LEAST_SHARE * whole:
            return 0.0
        starts: set[int] = set()
        for w in heapq.nlargest(RARE_WORDS, sorted(known), key=self.weight.__getitem__):
            starts.update(p - q for q, v in enumerate(notice) if v == w for p in places[w])
        best = 0.0
        for start in starts:
            part = words[max(start, 0) : start + len(notice)]
            shift = max(-start, 0)
            held = sum(self.weight[w] for w, v in zip(notice[shift:], part, strict=False) if w == v)
            if held > best * whole and held >= LEAST_SHARE * whole:
                if any(part[i : i + len(key)] == key for i in range(len(part) - len(key) + 1)):
                    best = held / whole
        return best

    def scan(self, text: str | None) -> tuple:
        words = words_of(text)
        known = self.words.intersection(words)
        places: dict[bytes, list[int]] = {}
        if any(known.issuperset(key) for key in self.keys):
            for i, w in enumerate(words):
                if w in known:
                    places.setdefault(w, []).append(i)
        starts = {label: s for phrase, label in self.phrases if (s := self._starts(words, places, phrase))}
        shares = {label: s for label, notice, key in self.notices if places and (s := self._share(words, places, notice, key))}
        every = [p for s in starts.values() for p in s]
        score = 1.0 if starts else max(shares.values(), default=0.0)
        return (
            len(words),
            len(every),
            min(every, default=None),
            max(every, default=None),
            ",".join(sorted(starts)),
            ",".join(sorted({*starts, *shares})),
            score,
        )


FOUND = (
    ("n_words", "long", pa.int64()),
    ("n_base", "long", pa.int64()),
    ("first_word", "long", pa.int64()),
    ("last_word", "long", pa.int64()),
    ("base_labels", "string", pa.string()),
    ("labels", "string", pa.string()),
    ("score", "double", pa.float64()),
)


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, tuple[str, str]] = NOTICES,
) -> DataFrame:
    """One row per document: its words, the places of ``phrases`` and all labels.

    ``base_labels`` are those of phrases, ``labels`` also those of ``notices``;
    ``score`` is 1 where a phrase stands, else the best notice's share in place.
    Null and empty texts have no words, no labels and score 0.  Each row is scanned
    by itself, so repeated rows give repeated results.
    """
    words = Index(phrases, notices, 0, {}).words
    index = Index(phrases, notices, *document_frequencies(docs, words, text_col))
    kind = docs.schema[id_col].dataType.simpleString()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [index.scan(text) for text in batch.column(1).to_pylist()]
            columns = [pa.array([r[i] for r in rows], t) for i, (_, _, t) in enumerate(FOUND)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *(n for n, _, _ in FOUND)])

    schema = ", ".join([f"id {kind}", *(f"{n} {t}" for n, t, _ in FOUND)])
    return docs.select(id_col, text_col).mapInArrow(scanned, schema)
