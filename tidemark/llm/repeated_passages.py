"""Repeated passages found by seed and extend, over all documents.

Each window of words is known by its smallest hash of a few words: the anchor.
Equal windows have equal anchors, so only places that share one can repeat each
other.  From a shared anchor a match is extended both ways, over all windows that
the anchor stands for.  Where two places agree in all of these, one comparison
settles them; where a repeat begins or ends, the single windows are compared.
Overlapping repeated windows together are the maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.grams import mixed, runs, word_hashes
from tidemark.llm.storage import settle

#: Shortest passage that counts as repeated, in words.
LEAST_WORDS = 20
#: Words in an anchor.
ANCHOR_WORDS = 5

_U = np.uint64
#: Low bits that hold an anchor's place; 2**28 words are more than a text can have.
_PLACE = _U(2**28 - 1)


def anchors(words: np.ndarray, least: int, size: int) -> tuple[np.ndarray, ...]:
    """``(anchor, around, start, n)``: runs of ``n`` windows from word ``start`` with one anchor.

    ``around`` is a hash of all words in these windows and of the anchor's place.
    """
    windows = runs(words, least)
    if not len(windows):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    grams = runs(words, size)
    smallest = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, wide = 1, least - size + 1
    while span < wide:
        step = min(span, wide - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    places = (smallest & _PLACE).astype(np.int64)
    start = np.flatnonzero(np.diff(places, prepend=-1))
    offset = (places - np.arange(len(places))).astype(np.uint64)
    around = np.add.reduceat(mixed(windows + offset * _U(0x9E3779B97F4A7C15)), start)
    n = np.diff(start, append=len(places))
    return grams[places[start]].view(np.int64), around.view(np.int64), start, n


def _covered(n_words: int, starts: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in windows from ``starts``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + least, -1)
    return np.cumsum(change[:-1]) > 0


def _finished(words: list[bytes], covered: np.ndarray) -> tuple:
    """``(n_words, n_removed, kept_sha256)`` without the covered words."""
    kept = [words[i] for i in np.flatnonzero(~covered).tolist()]
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def _places(ranges: list, kind: int) -> np.ndarray:
    """Every window of the ranges of one kind."""
    chosen = [np.arange(r["start"], r["start"] + r["n"]) for r in ranges if r["kind"] == kind]
    return np.unique(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)


def _beside(batch: pa.RecordBatch, rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """One row of results beside the key and id of each row of ``batch``."""
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())]
    return pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), *columns], ["key", "id", *types])


REPEATED, OPEN = 1, 2

FINISHED = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string()}
HALF = FINISHED | {
    "packed": pa.binary(),
    "covered": pa.binary(),
    "starts": pa.list_(pa.int32()),
    "windows": pa.list_(pa.int64()),
}


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least: int = LEAST_WORDS,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """``id, n_words, n_removed, kept_sha256``: each document without passages seen before.

    A word is removed if it lies in ``least`` consecutive words that also start
    earlier: in a document of smaller id, or earlier in the same one.  Windows are
    judged on the input, not on what is left.  Words are compared as they are;
    ASCII white space parts them.  Null and empty texts have no words.  Each row is a
    document of its own: those without an id come first, and those that share one
    follow each other as they were read.

    Only anchors, places and hashes are grouped.  Groups are summed before they are
    shuffled and joined back, so a passage in every document costs no task more than
    its share.  Texts travel compressed, and once more
    where a repeat's ends are open.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            yield _beside(batch, [(pack(t.encode()),) for t in batch.column("text").to_pylist()], {"packed": pa.binary()})

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = [anchors(word_hashes(unpack(t)), least, anchor_words) for t in batch.column("packed").to_pylist()]
            if not found:
                continue
            anchor, around, start, n = (np.concatenate(c) for c in zip(*found, strict=True))
            of = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [batch.column("key").take(of), batch.column("id").take(of), pa.array(anchor), pa.array(around)]
            columns += [pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "id", "anchor", "around", "start", "n"])

    # Keys are stored with the texts, as they can differ when the rows are read again.
    texts = settle(
        docs.select(
            F.monotonically_increasing_id().alias("key"),
            F.col(id_col).alias("id"),
            F.coalesce(text_col, F.lit("")).alias("text"),
        ).mapInArrow(packed, f"key long, id {kind}, packed binary")
    )
    places = texts.mapInArrow(seeds, f"key long, id {kind}, anchor long, around long, start int, n int")
    shared = places.groupBy("anchor").count().where("count > 1").select("anchor")
    met = settle(places.join(shared, "anchor"))

    # Places that agree all around an anchor are one class, of which the first stays open.
    place = F.struct("id", "key", "start")
    classes = settle(met.groupBy("anchor", "around").agg(F.min(place).alias("first")))
    several = classes.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("several"))
    classes = classes.join(several, "anchor", "left").drop("anchor")
    judged = met.join(classes, "around").select(
        "key", "start", "n", F.when(place != F.col("first"), REPEATED).when(F.col("several"), OPEN).alias("kind")
    )
    ranges = (
        judged.where("kind is not null")
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "n", "kind")).alias("ranges"))
    )

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for data, found in zip(batch.column("packed").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                text, found = unpack(data), [] if found is None else found
                words = text.split()
                repeated, unsure = _places(found, REPEATED), _places(found, OPEN)
                covered = _covered(len(words), repeated, least)
                unsure = np.setdiff1d(unsure, repeated, assume_unique=True)
                if len(unsure):
                    windows = runs(word_hashes(text), least)[unsure].view(np.int64)
                    rows.append((None, None, None, data, np.packbits(covered).tobytes(), unsure.astype(np.int32), windows))
                else:
                    rows.append((*_finished(words, covered), None, None, None, None))
            yield _beside(batch, rows, HALF)

    result = "n_words long, n_removed long, kept_sha256 string"
    half = settle(
        texts.join(ranges, "key", "left")
        .select("key", "id", "packed", "ranges")
        .mapInArrow(
            extended, f"key long, id {kind}, {result}, packed binary, covered binary, starts array<int>, windows array<long>"
        )
    )
    pending = half.where("packed is not null")
    windows = pending.select("key", "id", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select(
        "key", "id", F.col("w.starts").alias("start"), F.col("w.windows").alias("window")
    )
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = (
        windows.join(firsts, "window")
        .where(place != F.col("first"))
        .groupBy("key")
        .agg(F.collect_set("start").alias("later"))
    )

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for data, covered, more in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                words = unpack(data).split()
                known = np.unpackbits(np.frombuffer(covered, np.uint8), count=len(words)).astype(bool)
                starts = np.array([] if more is None else more, np.int64)
                rows.append(_finished(words, known | _covered(len(words), starts, least)))
            yield _beside(batch, rows, FINISHED)

    rest = (
        pending.join(later, "key", "left")
        .select("key", "id", "packed", "covered", "later")
        .mapInArrow(finished, f"key long, id {kind}, {result}")
    )
    return half.where("packed is null").select("id", *FINISHED).unionByName(rest.drop("key"))
