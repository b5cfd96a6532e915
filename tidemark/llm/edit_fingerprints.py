"""Document fingerprints that follow edit distance: order min-hash.

Each run of ``K`` characters is numbered by how often it occurred before.  In each
of ``BINS`` bins the smallest hashes are kept in text order and hashed together,
so a bin agrees between two texts only if both hold these runs in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import settle

K = 8
BINS = 64
KEPT = 2

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(29))


def fingerprint(text: str) -> np.ndarray:
    """``BINS`` numbers of 16 bits; 0 marks a bin without any run.

    A text shorter than ``K`` characters is padded to one run; an empty text has
    only zeros.
    """
    if not text:
        return np.zeros(BINS, np.uint16)
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + _U(1)
    if len(points) < K:
        points = np.pad(points, (0, K - len(points)))
    runs, step = points, 1
    while step < K:
        runs = runs[:-step] * _U(pow(int(_BASE), step, 2**64)) + runs[step:]
        step *= 2
    runs = _mixed(runs)
    n = len(runs)
    # Keys come from whole hashes, so that a run's key is the same in a text of any length.
    seen = np.zeros(n, np.uint64)
    ordered = np.sort(runs)
    several = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(several):
        again = np.flatnonzero(several[np.minimum(np.searchsorted(several, runs), len(several) - 1)] == runs)
        again = again[np.argsort(runs[again], kind="stable")]
        places = np.arange(len(again))
        first = np.append(True, runs[again[1:]] != runs[again[:-1]])
        seen[again] = places - np.maximum.accumulate(np.where(first, places, 0))
    keys = _mixed(runs + seen * _BASE)
    at = np.argsort(keys)
    keys = keys[at]
    starts = np.searchsorted(keys, np.arange(BINS, dtype=np.uint64) << _U(64 - BINS.bit_length() + 1))
    ends = np.append(starts[1:], n)
    chosen = starts[:, None] + np.arange(KEPT)
    held = chosen < ends[:, None]
    picked = np.where(held, at[np.minimum(chosen, n - 1)], n)
    picked.sort(axis=1)
    values = np.append(runs, _U(0))[picked]
    joined = np.zeros(BINS, np.uint64)
    for column in values.T:
        joined = _mixed(joined * _BASE + column + _U(1))
    return np.where(held[:, 0], (joined >> _U(48)) | _U(1), _U(0)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of bins that agree, without those empty in both; 1 for two empty texts."""
    used = (a != 0) | (b != 0)
    n = int(used.sum())
    return float(((a == b) & used).sum() / n) if n else 1.0


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of ``following``'s start."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compared(text: str, following: str, own: np.ndarray, after: np.ndarray) -> tuple:
    edited = edited_text(text, following)
    changed = fingerprint(edited)
    return (
        len(text),
        hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
        own.tobytes(),
        changed.tobytes(),
        likeness(own, changed),
        likeness(own, after),
    )


RESULT = "n_chars long, edited_sha256 string, own binary, edited binary, near_edited double, near_next double"


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited text and to the next document.

    Documents follow each other by id, and the first follows the last.  Null text
    counts as empty; a null id comes first; rows that repeat an id follow each
    other by text.  Returns ``id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.

    Texts are shuffled once, by ranges of ids.  A task sees each document with the
    next; only the pairs across two tasks are joined afterwards.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["edge", "part", "id", "text", *(c.split()[0] for c in RESULT.split(", "))]
    schema = f"edge string, part int, id {kind}, text string, {RESULT}"

    def along(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), None
        empty = (None,) * 6
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                own = fingerprint(text)
                if before is None:
                    rows.append(("first", part, doc_id, text, *empty))
                else:
                    rows.append(("", part, before[0], None, *_compared(before[1], text, before[2], own)))
                before = (doc_id, text, own)
            yield pd.DataFrame(rows, columns=names)
        if before is not None:
            yield pd.DataFrame([("last", part, before[0], before[1], *empty)], columns=names)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = settle(texts.repartitionByRange("id").sortWithinPartitions("id", "text").mapInPandas(along, schema))

    # One row for each task that had documents, in their order; the last is followed by the first.
    parts = found.where("edge = 'first'").select("part")
    order = Window.orderBy("part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = parts.select("part", F.coalesce(F.lead("part").over(order), F.first("part").over(whole)).alias("next"))
    starts = found.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following"))
    across = found.where("edge = 'last'").select("part", "id", "text").join(follows, "part").join(starts, "next")

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (r.id, *_compared(r.text, r.following, fingerprint(r.text), fingerprint(r.following)))
                for r in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(rows, columns=["id", *names[4:]])

    edges = across.select("id", "text", "following").mapInPandas(joined, f"id {kind}, {RESULT}")
    return (
        found.where("edge = ''")
        .drop("edge", "part", "text")
        .unionByName(edges)
        .select(
            "id",
            "n_chars",
            "edited_sha256",
            F.lower(F.hex("own")).alias("fingerprint"),
            F.lower(F.hex("edited")).alias("edited_fingerprint"),
            "near_edited",
            "near_next",
        )
    )
