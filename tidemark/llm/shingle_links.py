"""Exact Jaccard join of documents by their word shingles, with set relations.

Two sets at least as alike as the threshold share one of their first shingles when
both are in the same order, rarest first.  These prefixes are indexed.  Each index
list is ordered by set size and cut into blocks in which sizes can still match; a
block's sets are compared with its first one only.  What that shows settles most
of the other pairs: sets linked to the same one are in one group already, and sets
whose distances to it differ too much cannot be alike.  Only the pairs that remain
are compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.grams import mixed, runs, word_hashes
from tidemark.llm.storage import settle

SHINGLE_WORDS = 5
#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80

#: Counters over all shingles, by the low bits of their hashes: 1 MB whatever the input.
COUNTERS = 2**18
#: Counters travel in slices; each task adds up those of at most so many others.
SLICE = 2**12
TOGETHER = 1024

#: Bits that tell for each part of all shingles whether a set has an odd number of them.
PARITY_BITS = 4096

#: Sets of an index list that are compared as one block.
BLOCK = 1024
#: Pairs of sets looked at together in a task.
PAIRS_AT_ONCE = 50_000

_U = np.uint64


def parity(found: np.ndarray) -> bytes:
    """Bits that differ between two sets in at most as many places as the sets do."""
    odd = np.bincount((found & _U(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def shingles(text: str | bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle."""
    hashed = word_hashes((text.encode() if isinstance(text, str) else text).lower())
    return np.unique(runs(hashed, min(words, len(hashed)) or 1))


def _set_key(found: np.ndarray) -> int | None:
    """A hash of the whole set, None if it is empty."""
    if not len(found):
        return None
    return int(mixed(mixed(found).sum(keepdims=True) + found.sum(keepdims=True)).view(np.int64)[0])


def _least_common(smaller: np.ndarray, larger: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of these sizes have to share."""
    return -(-percent * (smaller + larger) // (100 + percent))


def _described(texts: DataFrame, words: int, kind: str) -> tuple[DataFrame, np.ndarray]:
    """``(id, n, node)`` of each document, and how often each counter's shingles occur.

    Equal sets are one node.
    """

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sizes, nodes = [], []
            for text in batch["text"]:
                found = shingles(text, words)
                np.add.at(counts, (found & _U(COUNTERS - 1)).astype(np.int64), 1)
                sizes.append(len(found))
                nodes.append(_set_key(found))
            # Nullable integers: as floating point, keys would lose their last digits.
            keys = pd.array(nodes, dtype="Int64")
            yield pd.DataFrame({"id": batch["id"], "n": sizes, "node": keys, "slice": None, "counts": None})
        parts = counts.astype(np.uint32).reshape(-1, SLICE)
        task = TaskContext.get().partitionId() // TOGETHER
        yield pd.DataFrame(
            [(None, None, task, i, p.tobytes()) for i, p in enumerate(parts)], columns=["id", "n", "node", "slice", "counts"]
        )

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint32).astype(np.uint64) for c in rows["counts"])
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pd.DataFrame({"node": rows["node"][:1], "slice": rows["slice"][:1], "counts": [total.tobytes()]})

    found = settle(texts.mapInPandas(described, f"id {kind}, n long, node long, slice int, counts binary"))
    sums = found.where("slice is not null").select("node", "slice", "counts")
    for keys in (("slice", "node"), ("slice",)):
        sums = sums.groupBy(*keys).applyInPandas(added, sums.schema)
    counters = np.zeros((COUNTERS // SLICE, SLICE), np.uint32)
    for row in sums.collect():
        counters[row["slice"]] = np.frombuffer(row["counts"], np.uint32)
    return found.where("slice is null").select("id", "n", "node"), counters.ravel()


def _index_lists(texts: DataFrame, counters: np.ndarray, words: int, percent: int) -> DataFrame:
    """``(token, node, n, place, leader)`` of index lists with more than one set."""
    known = texts.sparkSession.sparkContext.broadcast(counters)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, words)
                node = _set_key(found)
                if node is None or node in seen:
                    continue
                seen.add(node)
                n = len(found)
                often = known.value[(found & _U(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                order = np.argsort((often << _U(32)) | (found >> _U(32)), kind="stable")
                rows.append((found[order[: n - -(-percent * n // 100) + 1]].view(np.int64), node, n))
            if rows:
                sizes = [len(r[0]) for r in rows]
                yield pd.DataFrame(
                    {
                        "token": np.concatenate([r[0] for r in rows]),
                        "node": np.repeat([r[1] for r in rows], sizes),
                        "n": np.repeat([r[2] for r in rows], sizes),
                        "place": np.concatenate([np.arange(s) for s in sizes]),
                    }
                )

    def led(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, token, last, leaders = None, None, None, []
        for batch in _with_end(batches):
            rows = batch if held is None else pd.concat([held, batch])
            held, rows = (rows[-1:], rows[:-1]) if len(batch) else (None, rows)
            if not len(rows):
                continue
            tokens = rows["token"].to_numpy()
            after = np.append(tokens[1:], held["token"].to_numpy() if held is not None else ~tokens[-1:])
            shared = tokens == after
            shared[1:] |= shared[:-1]
            shared[0] |= token == tokens[0]
            out = []
            for row in zip(*(rows[c].to_numpy()[shared].tolist() for c in ("token", "node", "n", "place")), strict=True):
                if row[0] != token:
                    token, leaders = row[0], []
                elif row[1] == last:
                    continue
                last, n = row[1], row[2]
                for leader, size in leaders:
                    if 100 * min(n, size) >= percent * max(n, size):
                        break
                else:
                    leader = last
                    leaders.append((last, n))
                out.append((*row, leader))
            yield pd.DataFrame(out, columns=["token", "node", "n", "place", "leader"])

    posted = texts.select("text").mapInPandas(prefixes, "token long, node long, n int, place int")
    ordered = posted.repartition("token").sortWithinPartitions("token", "place", "n", "node")
    return settle(ordered.mapInPandas(led, "token long, node long, n int, place int, leader long"))


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches, then an empty one."""
    last = None
    for last in batches:
        if len(last):
            yield last
    if last is not None:
        yield last[:0]


def _block_pairs(rows: DataFrame, percent: int, block: int) -> DataFrame:
    """``rows`` once for each pair of blocks ``(low, high)`` of their list that they belong to.

    Blocks follow groups, then sizes.  Pairs of blocks that lie in one group, or
    whose sizes cannot match, are left out; a block is also paired with itself.
    """
    order = Window.partitionBy("token").orderBy("team", "n", "node")
    rows = settle(rows.withColumn("block", F.floor((F.row_number().over(order) - 1) / block)))
    blocks = rows.groupBy("token", "block").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("team").alias("first"), F.max("team").alias("last")
    )
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = a.join(b, F.expr("a.token = b.token and a.block <= b.block")).where(
        "not (a.first = b.last and a.last = b.first and a.first = a.last)"
        f" and 100 * a.most >= {percent} * b.least and 100 * b.most >= {percent} * a.least"
    )
    sides = pairs.select(
        F.col("a.token").alias("token"),
        F.col("a.block").alias("low"),
        F.col("b.block").alias("high"),
        F.explode(F.array_distinct(F.array("a.block", "b.block"))).alias("block"),
    )
    return rows.join(sides, ["token", "block"])


def _open_pairs(
    lists: DataFrame, compared: DataFrame, labels: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Pairs of an index list that the comparisons with leaders leave open."""
    near = compared.select(F.col("a").alias("leader"), F.col("b").alias("node"), "near")
    group = labels.withColumnRenamed("component", "team")
    known = lists.join(group, "node", "left").withColumn("team", F.coalesce("team", "node"))
    mixed_lists = known.groupBy("token").agg(F.min("team").alias("low"), F.max("team").alias("high")).where("low != high")
    rows = known.join(mixed_lists.select("token"), "token").join(near, ["leader", "node"], "left")
    rows = _block_pairs(rows, percent, BLOCK).join(texts.select("node", "odd"), "node")
    keys = ["token", "low", "high"]
    apart = 1 - percent / 100 + 1e-9

    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in _with_end(batches):
            rows = batch if held is None else pd.concat([held, batch])
            # The last pair of blocks may go on in the next batch.
            ends = (rows[keys] == rows[keys].iloc[-1]).all(axis=1) if len(batch) else np.zeros(len(rows), bool)
            held, rows = (rows[ends], rows[~ends]) if len(batch) else (None, rows)
            if len(rows):
                yield from _pairs_of_lists(rows, keys, percent, apart)

    spread = rows.repartition(*keys).sortWithinPartitions(*keys, "n", "node")
    return settle(
        spread.select(*keys, "block", "node", "n", "place", "leader", "team", "near", "odd")
        .mapInPandas(paired, "a long, b long")
        .distinct()
    )


def _pairs_of_lists(rows: pd.DataFrame, keys: list[str], percent: int, apart: float) -> Iterator[pd.DataFrame]:
    """Open pairs within the block, or across the two, that each run of equal ``keys`` holds.

    Rows of a run ascend by size.  The pairs of all runs are formed together, as many at
    a time as fit in memory.
    """
    node, n, place, leader, team, block = (
        rows[c].to_numpy() for c in ("node", "n", "place", "leader", "team", "block")
    )
    across = rows["low"].to_numpy() != rows["high"].to_numpy()
    near = np.where(node == leader, 1.0, rows["near"].to_numpy(dtype=float))
    odd = np.frombuffer(b"".join(rows["odd"]), np.uint64).reshape(len(node), -1)
    values = rows[keys].to_numpy()
    run = np.r_[0, np.cumsum((values[1:] != values[:-1]).any(axis=1))]
    # Partners of a row are those after it in its run that are not too large.
    step = n.max() + 1
    ends = np.searchsorted(run * step + n, run * step + np.minimum(100 * n // percent, n.max()), side="right")
    partners = ends - np.arange(len(node)) - 1
    total = np.r_[0, np.cumsum(partners)]
    start = 0
    while start < len(node):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS_AT_ONCE, side="right")) - 1)
        i = np.repeat(np.arange(start, stop), partners[start:stop])
        j = i + 1 + np.arange(len(i)) - (total[i] - total[start])
        start = stop
        settled = (leader[j] == leader[i]) & (np.abs(near[j] - near[i]) > apart)
        settled |= (leader[j] == node[i]) | (team[j] == team[i]) | (across[i] & (block[j] == block[i]))
        i, j = i[~settled], j[~settled]
        common = _least_common(n[i], n[j], percent)
        fits = np.minimum(place[i], place[j]) + np.minimum(n[i] - place[i], n[j] - place[j]) >= common
        i, j, common = i[fits], j[fits], common[fits]
        differ = np.bitwise_count(odd[j] ^ odd[i]).sum(axis=1, dtype=np.int64)
        close = differ <= n[i] + n[j] - 2 * common
        if close.any():
            yield pd.DataFrame({"a": node[i[close]], "b": node[j[close]]})


def _compared(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``(a, b, near, linked)``: the exact likeness of each pair of nodes."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, last, own = zstandard.ZstdDecompressor().decompress, None, None
        for batch in batches:
            rows = []
            for a, b, text_a, text_b in batch.itertuples(index=False):
                if a != last:
                    last, own = a, shingles(unpack(text_a), words)
                other = shingles(unpack(text_b), words)
                common = len(np.intersect1d(own, other, assume_unique=True))
                union = len(own) + len(other) - common
                rows.append((a, b, common / union, 100 * common >= percent * union))
            yield pd.DataFrame(rows, columns=["a", "b", "near", "linked"])

    first = texts.select(F.col("node").alias("a"), F.col("packed").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("packed").alias("text_b"))
    both = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
    return settle(both.mapInPandas(compared, "a long, b long, near double, linked boolean"))


def link_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """``id, n_shingles, component_id`` of each row.

    A document's set holds its distinct runs of ``words`` words, with A-Z in lower
    case; fewer words are one run.  Documents link when ``100 * intersection >=
    percent * union``; ``component_id`` is the smallest id reachable by links.  A
    document without words has an empty set and is alone, as is null text.  Equal
    sets are compared once.  Rows that repeat an id are sets of their own.

    No link between different sets is missed: every pair of an index list is either
    compared, in one group already, or too far apart by size, place or distance.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    members, counters = _described(texts, words, kind)
    lists = _index_lists(texts, counters, words, percent)

    # One text for each set that shares a list with another.
    needed = lists.select("node").distinct()
    chosen = members.join(needed, "node").groupBy("node").agg(F.min("id").alias("chosen_id"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            odd = [parity(shingles(t, words)) for t in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "packed": [pack(t.encode()) for t in batch["text"]], "odd": odd})

    kept = settle(
        texts.join(chosen, F.col("id") == F.col("chosen_id"))
        .select("node", "text")
        .mapInPandas(packed, "node long, packed binary, odd binary")
    )
    led = lists.where("leader != node").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    compared = _compared(led, kept, words, percent)
    links = compared.where("linked").select("a", "b")
    groups = components(links)
    more = _compared(_open_pairs(lists, compared, groups, kept, percent), kept, words, percent)
    groups = components(links.unionByName(more.where("linked").select("a", "b")))

    labelled = members.join(groups, "node", "left").withColumn("team", F.coalesce("component", "node"))
    smallest = labelled.where("team is not null").groupBy("team").agg(F.min("id").alias("smallest"))
    return labelled.join(smallest, "team", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each group of linked documents; columns unchanged."""
    found = link_documents(docs, id_col, text_col)
    gone = settle(found.where("id != component_id").select(F.col("id").alias("gone_id")).distinct())
    return docs.join(gone, docs[id_col] == gone.gone_id, "left_anti")
