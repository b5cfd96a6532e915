"""Packing token ids into fixed windows with controlled source proportions.

Documents are dealt to partitions by id.  In each, deficit round-robin over one
queue per source fills every window: a source earns credit by its target share,
spends it on the pieces it places, and keeps what is left for the next window.
The last window of each partition stays open; a second round packs the open ones
together, with the credits that their sources have left.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settle

WINDOW = 1024
#: A source waits until its credit pays for so many tokens, so that pieces stay long.
LEAST_PIECE = 256
#: Distinct words whose ids a worker remembers.
CACHED_WORDS = 200_000
#: Open windows packed together in the second round, each below one window.
OPEN_TOGETHER = 1024

#: Word pattern of the byte-level tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "source string, credit double, ids binary"
)


class WordIds(dict):
    """Little-endian 32-bit ids of words after one space, or led by a line break.

    The vocabulary's own library encodes whole texts that do not fall apart into
    such words; the others are encoded word by word from the same vocabulary.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole = Tokenizer.from_file(path)
        added = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        self.special = tuple(added)
        # Bytes are written as printable characters in the vocabulary: themselves, or 256 and up in order.
        shown = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
        rest = (b for b in range(256) if b not in shown)
        value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(value[c] for c in t): i for t, i in self.whole.get_vocab().items() if t not in added}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, part: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        ids = self.words.encode_ordinary(part if part[0] == "\n" else " " + part)
        found = self[part] = b"".join(i.to_bytes(4, "little") for i in ids)
        return found

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            ids = self.whole.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        # Words fall apart only where one space or one line break stands between them, and no other white space.
        if " ".join(text.split()) != text.replace("\n", " "):
            return b"".join(i.to_bytes(4, "little") for i in self.words.encode_ordinary(text))
        parts = text.replace("\n", " \n").split(" ")
        first = b"".join(i.to_bytes(4, "little") for i in self.words.encode_ordinary(parts[0]))
        return first + b"".join(map(self.__getitem__, parts[1:]))


_workers: dict[str, WordIds] = {}


def _word_ids(name: str) -> WordIds:
    if name not in _workers:
        _workers[name] = WordIds(SparkFiles.get(name))
    return _workers[name]


def fill_windows(
    queues: dict[str, deque], shares: dict[str, float], credit: dict[str, float], window: int, least: int
) -> Iterator[list[tuple]]:
    """Yield windows of ``(item, from, to)`` until the queues are empty.

    A queue holds ``[item, from, to]`` token ranges.  Each window, a source earns
    ``window`` times its share; whoever has most credit is served next.  When no
    source can pay for ``least`` tokens, the richest goes on credit, so windows
    are full as long as tokens remain.
    """
    while queues:
        total = sum(shares[s] for s in queues) or 1.0
        for s in queues:
            credit[s] += window * shares[s] / total
        room, out = window, []
        while room and queues:
            s = max(queues, key=lambda k: (credit[k], k))
            spend = min(room, max(least, int(credit[s])))
            while spend and s in queues:
                piece = queues[s][0]
                n = min(spend, piece[2] - piece[1])
                out.append((piece[0], piece[1], piece[1] + n))
                piece[1] += n
                spend, room, credit[s] = spend - n, room - n, credit[s] - n
                if piece[1] == piece[2]:
                    queues[s].popleft()
                    if not queues[s]:
                        del queues[s]
        yield out


def _pack(items: list[tuple], number: int, leave_open: bool, window: int, least: int) -> pd.DataFrame:
    """Pieces of ``items``: (id, start, ids, doc_tokens, source, credit)."""
    queues: dict[str, deque] = defaultdict(deque)
    shares: dict[str, float] = defaultdict(float)
    credit: dict[str, float] = defaultdict(float)
    for i, (_, _, ids, _, source, owed) in enumerate(items):
        queues[source].append([i, 0, len(ids) // 4])
        shares[source] += len(ids) // 4
        credit[source] += owed
    rows = []
    for n, pieces in enumerate(fill_windows(dict(queues), shares, credit, window, least)):
        unfilled = leave_open and sum(b - a for _, a, b in pieces) < window
        offset = 0
        for i, a, b in pieces:
            doc_id, start, ids, doc_tokens, source, _ = items[i]
            own = ids[4 * a : 4 * b]
            rows.append(
                (doc_id, start + a, b - a, zlib.crc32(own), doc_tokens, number * 2**32 + n, offset, source)
                + ((credit[source], own) if unfilled else (None, None))
            )
            offset += b - a
    columns = [part.split()[0] for part in PIECES.split(", ")]
    return pd.DataFrame(rows, columns=columns).astype({"credit": "float64"})


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    window: int = WINDOW,
    least_piece: int = LEAST_PIECE,
    end_id: int = 0,
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    One row per piece: ``id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  A document's ids are its text's, then ``end_id``; null or empty
    text is ``end_id`` alone.  Each id lies in exactly one piece; pieces fill a
    sequence from 0 without gaps.  Target shares are the sources' shares of all
    tokens, so each window is a sample of the whole; null is a source too.  Rows
    that repeat an id are packed as often as they occur.
    """
    name = os.path.basename(tokenizer_path)
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = PIECES.format(id=kind)
    end = end_id.to_bytes(4, "little")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, items = _word_ids(name), []
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = words.encode(row.text or "") + end
                items.append((row.id, 0, ids, len(ids) // 4, row.source, 0.0))
        if items:
            yield _pack(items, TaskContext.get().partitionId(), True, window, least_piece)

    dealt = (
        docs.select(
            F.col(id_col).alias("id"),
            F.col(text_col).alias("text"),
            F.coalesce(F.col(source_col).cast("string"), F.lit("\0")).alias("source"),
        )
        .repartition("id", "text")
        .sortWithinPartitions("id", F.length("text"))
    )
    pieces = settle(dealt.mapInPandas(fill, schema))

    def close(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sequence_id", "offset"])
        items = [
            (r.id, r.start, r.ids, r.doc_tokens, r.source, r.credit) for r in rows.itertuples(index=False)
        ]
        return _pack(items, 2**30 + int(key[0]), False, window, least_piece)

    group = F.floor(F.shiftright("sequence_id", 32) / OPEN_TOGETHER)
    closed = pieces.where("ids is not null").groupBy(group.alias("group")).applyInPandas(close, schema)
    return pieces.where("ids is null").unionByName(closed).drop("source", "credit", "ids")
