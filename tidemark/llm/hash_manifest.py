"""Merkle trees over a dataset, kept as an append-only log, with a proof for each row.

Rows of a group form one tree: row digests in order, hashed in runs of 16, level by
level.  The tops of all groups form the tree of the dataset.  A node is the SHA-256 of
the hex digests below it.

Builders work on aligned blocks of 4096 nodes and append each node as it completes:
children first, then their parent (postorder).  Where a node stands in its tree's log
follows from the sizes of the subtrees before it, so a proof is read by address: no
search, and no tree in memory.  A block is the most that one task holds at a time,
however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.storage import settle

WIDTH = 16
#: Levels that a builder completes over its block of ``WIDTH ** DEPTH`` nodes.
DEPTH = 3
BLOCK = WIDTH**DEPTH

#: Name of the tree over all groups; a group's tree is "-" for null, else "=" and its name.
WHOLE = ""

LOG = "tree string, size long, level int, number long, position long, top boolean, digest string"
SIBLING = "array<struct<step int, side string, position long>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns: each ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""

    def part(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def folded(leaf: Column | str, steps: Column | str) -> Column:
    """The top digest that ``leaf`` and the siblings of its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def _above(count: int) -> int:
    return -(-count // WIDTH)


def position(level: int, number: int, size: int) -> int:
    """Place in the log of node ``number`` of ``level`` in a tree of ``size`` leaves.

    Before its last leaf come all nodes that the leaves up to there complete; after it,
    the node's descendants on the way up, one for each level.
    """
    leaves = min((number + 1) * WIDTH**level, size) - 1
    place = level
    while leaves:
        place += leaves
        leaves //= WIDTH
    return place


def siblings(level: int, number: int, size: int) -> Iterator[tuple[int, str, int]]:
    """``(step, side, position)`` of the nodes that lead from a node to the top of its tree."""
    count = -(-size // WIDTH**level)
    step = 0
    while count > 1:
        start = number - number % WIDTH
        for k in range(start, min(start + WIDTH, count)):
            if k != number:
                yield step, "before" if k < number else "after", position(level, k, size)
        level, number, count, step = level + 1, number // WIDTH, _above(count), step + 1


def completed(digests: Iterable[str], first: int, level: int, size: int) -> Iterator[tuple[int, int, bool, str]]:
    """``(level, number, top, digest)`` of each node as the nodes from ``first`` on complete it.

    ``digests`` are consecutive nodes of ``level``, starting at a block's edge.
    """
    runs: list[list[str]] = [[] for _ in range(DEPTH)]
    width = -(-size // WIDTH**level)
    for number, digest in enumerate(digests, first):
        count = width
        if level == 0:
            yield 0, number, count == 1, digest
        for up, run in enumerate(runs, 1):
            if count == 1:
                break
            run.append(digest)
            if (number + 1) % WIDTH and number + 1 < count:
                break
            digest = hashlib.sha256("".join(run).encode()).hexdigest()
            run.clear()
            number, count = number // WIDTH, _above(count)
            yield level + up, number, count == 1, digest


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``number``, the place of each row in its tree by ``key`` and ``digest``, and the tree's ``size``.

    Rows are sorted over all tasks and counted per task, so no task sees a whole tree.
    """
    order = ["tree", "key", "digest"]
    placed = settle(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    ).withColumn("task", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.withColumns({
        "size": F.sum("n").over(tree),
        "start": F.col("start") + F.col("n") - F.sum("n").over(tree.orderBy("task")),
    })
    numbered = placed.join(runs.drop("n"), ["tree", "task"])
    return numbered.withColumn("number", F.col("place") - F.col("start")).drop("place", "start", "task", "key")


def _log(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (:data:`LOG`), appended by aligned builders."""

    def build(level: int):
        def append(key: tuple, block: pa.Table) -> pa.Table:
            block = block.sort_by("number")
            tree, size, first = block["tree"][0].as_py(), block["size"][0].as_py(), block["number"][0].as_py()
            nodes = completed(block["digest"].to_pylist(), first, level, size)
            rows = [(tree, size, lv, k, position(lv, k, size), top, digest) for lv, k, top, digest in nodes]
            columns = zip(*rows) if rows else [[]] * len(schema)
            return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        return append

    schema = pa.schema([
        ("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("number", pa.int64()),
        ("position", pa.int64()), ("top", pa.bool_()), ("digest", pa.string()),
    ])
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, level, log = leaves, 0, None
    while log is None or largest > WIDTH**level:
        blocks = nodes.select("tree", "size", "number", "digest").groupBy("tree", F.expr(f"number div {BLOCK}"))
        built = settle(blocks.applyInArrow(build(level), LOG))
        log = built if log is None else log.unionByName(built)
        level += DEPTH
        nodes = built.where((F.col("level") == level) & ~F.col("top"))
    return log


def _addressed(places: DataFrame, level: int, log: DataFrame) -> DataFrame:
    """``tree, block, step, side, digest``: the nodes above ``level`` that prove each of ``places``.

    ``places`` has ``tree, block``, and ``within, number, size``: a node of the tree ``within``.
    """

    @F.arrow_udf(SIBLING)
    def find(numbers: pa.Array, sizes: pa.Array) -> pa.Array:
        found = [list(siblings(level, k, n)) for k, n in zip(numbers.to_pylist(), sizes.to_pylist())]
        item = pa.struct([("step", pa.int32()), ("side", pa.string()), ("position", pa.int64())])
        return pa.array(found, pa.list_(item))

    wanted = places.select("tree", "block", "within", F.explode(find("number", "size")).alias("node"))
    wanted = wanted.select("tree", "block", "within", "node.*")
    nodes = log.select(F.col("tree").alias("within"), "position", "digest")
    return wanted.join(nodes, ["within", "position"]).drop("within")


def _proofs(key: tuple, rows: pa.Table, nodes: pa.Table) -> pa.Table:
    """The rows of a block with ``steps`` from each one to the top of the dataset."""
    size, block = rows["size"][0].as_py(), rows["number"][0].as_py() // BLOCK
    own: dict[int, str] = {}
    above: dict[int, dict[str, list[tuple[int, str]]]] = {}
    tops: dict[str, str] = {}
    for step, side, place, digest in zip(*(nodes[c].to_pylist() for c in ("step", "side", "position", "digest"))):
        if side == "own":
            own[place] = digest
        elif side in ("subroot", "root"):
            tops[side] = digest
        else:
            above.setdefault(step, {"before": [], "after": []})[side].append((place, digest))

    def joined(nodes: list[tuple[int, str]]) -> str:
        return "".join(digest for _, digest in sorted(nodes))

    counts = [size]
    while counts[-1] > 1 and len(counts) <= DEPTH:
        counts.append(_above(counts[-1]))
    top = len(counts) - 1
    paths = {block * BLOCK // WIDTH**top: [(joined(s["before"]), joined(s["after"])) for _, s in sorted(above.items())]}
    for level in range(top - 1, -1, -1):
        below = {}
        for parent, path in paths.items():
            run = range(parent * WIDTH, min((parent + 1) * WIDTH, counts[level]))
            digests = [own[position(level, k, size)] for k in run]
            for j, k in enumerate(run):
                below[k] = [("".join(digests[:j]), "".join(digests[j + 1 :])), *path]
        paths = below
    steps = pa.array(
        [paths[k] for k in rows["number"].to_pylist()],
        pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])),
    )
    same = [pa.array([tops[side]] * len(rows), pa.string()) for side in ("subroot", "root")]
    return pa.table([rows["row"], *same, steps], ["row", "subroot", "root", "steps"])


def prove(rows: DataFrame, digest: str, group: str, order: str) -> tuple[DataFrame, DataFrame]:
    """The rows with their proofs, and the log of all nodes.

    ``rows`` should be narrow: an id and digests, not texts.  The first result has them
    as the struct ``row``, whatever their names, with ``subroot`` (top of the row's
    group), ``root`` (top of all) and ``steps``: the siblings on the way there as joined
    hex digests ``before`` and ``after``.  :func:`folded` leads from a digest and its
    steps back to the root.

    Leaves ascend by ``order``, nulls first; rows equal there ascend by digest.  Groups
    ascend by name in UTF-8 bytes; null is a group of its own and comes first.  A lone
    row is its group's top.  An empty table has no nodes.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = settle(
        rows.select(
            name.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row")
        )
    )
    leaves = _numbered(leaves)
    groups_log = _log(leaves)
    subroots = groups_log.where("top").select(
        F.lit(WHOLE).alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("group")
    )
    subroots = _numbered(subroots)
    log = groups_log.unionByName(whole_log := _log(subroots))

    block = F.expr(f"number div {BLOCK}").alias("block")
    blocks = leaves.groupBy("tree", block).agg(F.first("size").alias("size"))
    upper = _addressed(blocks.withColumns({"within": F.col("tree"), "number": F.col("block")}), DEPTH, groups_log)
    tops = subroots.select(
        F.col("group").alias("tree"), F.col("tree").alias("within"), "number", F.col("size").alias("groups"), "digest"
    )
    of_group = blocks.drop("size").join(tops, "tree").withColumnRenamed("groups", "size")
    # Steps over the groups come after those in a group, whose tree has far fewer than 64 levels.
    across = _addressed(of_group, 0, whole_log).withColumn("step", F.col("step") + 64)

    def node(side: str, position: Column = F.lit(None).cast("long")) -> list[Column]:
        return [position.alias("position"), F.lit(None).cast("int").alias("step"), F.lit(side).alias("side")]

    inner = groups_log.where(F.col("level") < DEPTH).withColumn(
        "block", F.expr(f"number div cast(pow({WIDTH}, {DEPTH} - level) as long)")
    )
    root = whole_log.where("top").first()
    parts = [
        inner.select("tree", "block", *node("own", F.col("position")), "digest"),
        of_group.select("tree", "block", *node("subroot"), "digest"),
        blocks.select("tree", "block", *node("root"), F.lit(root and root.digest).alias("digest")),
        upper,
        across,
    ]
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    added = StructType.fromDDL("subroot string, root string, steps array<struct<before string, after string>>")
    proved = (
        leaves.select("tree", block, "number", "size", "row")
        .groupBy("tree", "block")
        .cogroup(nodes.groupBy("tree", "block"))
        .applyInArrow(_proofs, StructType([leaves.schema["row"], *added]))
    )
    return proved, log
