"""Hash trees, their log and proofs against trees built plainly in memory.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.hash_manifest import completed, folded, position, prove, row_digest

SCHEMA = "id long, part string, digest string, tree string, number int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(digests: list[str]) -> list[list[str]]:
    out = [digests]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][k : k + 16])) for k in range(0, len(out[-1]), 16)])
    return out


def path(tree: list[list[str]], k: int) -> list[tuple[str, str]]:
    steps = []
    for level in tree[:-1]:
        start = k - k % 16
        steps.append(("".join(level[start:k]), "".join(level[k + 1 : start + 16])))
        k //= 16
    return steps


def rows() -> list[tuple]:
    """One group over several blocks, small ones, a lone row, null names and ids, repeated rows."""
    chance = random.Random(4)
    sizes = {"big": 5000, None: 40, "": 16, "é": 17, "zz": 1, "-": 2, **{f"g{i}": i % 5 + 1 for i in range(20)}}
    made = [(i, part) for part, n in sizes.items() for i in chance.sample(range(10**6), n)]
    made += [(None, "é"), (None, "é"), made[0], made[0]]
    chance.shuffle(made)
    return [(i, part, sha(f"{i} {part} {k % 7}"), "clash", 3) for k, (i, part) in enumerate(made)]


def test_proofs_match_trees_in_memory(spark):
    made = rows()
    groups: dict = {}
    for i, part, digest, *_ in made:
        groups.setdefault(part, []).append(((i is not None, i or 0), digest))
    names = sorted(groups, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: levels([d for _, d in sorted(groups[p])]) for p in names}
    whole = levels([trees[p][-1][0] for p in names])
    expected = []
    for n, part in enumerate(names):
        for k, digest in enumerate(trees[part][0]):
            expected.append((part, digest, trees[part][-1][0], path(trees[part], k) + path(whole, n)))

    proved, log = prove(spark.createDataFrame(made, SCHEMA).repartition(7), "digest", "part", "id")
    found = proved.withColumn("again", folded("row.digest", "steps")).collect()
    assert {r.root for r in found} == {r.again for r in found} == {whole[-1][0]}
    assert all(tuple(r.row)[3:] == ("clash", 3) for r in found)
    have = [(r.row.part, r.row.digest, r.subroot, [tuple(s) for s in r.steps]) for r in found]
    assert sorted(have, key=str) == sorted(expected, key=str)
    # Each tree's log is written whole and without gaps, children before parents.
    for tree in log.groupBy("tree").agg(F.sort_array(F.collect_list("position")).alias("places")).collect():
        assert tree.places == list(range(len(tree.places)))
    assert log.count() == sum(map(len, whole)) + sum(len(level) for t in trees.values() for level in t)


@pytest.mark.parametrize("size", [1, 2, 15, 16, 17, 255, 256, 257, 300, 4095, 4096])
def test_nodes_complete_in_the_order_of_their_positions(size):
    nodes = list(completed(map(str, range(size)), 0, 0, size))
    assert [position(level, number, size) for level, number, *_ in nodes] == list(range(len(nodes)))
    assert [top for *_, top, _ in nodes] == [False] * (len(nodes) - 1) + [True]


def test_an_altered_row_does_not_lead_to_the_root(spark):
    made = spark.createDataFrame([(i, "a", sha(str(i)), "", 0) for i in range(20)], SCHEMA)
    proved, _ = prove(made, "digest", "part", "id")
    wrong = proved.where(folded(F.sha2("row.digest", 256), "steps") == F.col("root"))
    assert proved.count() == 20 and wrong.count() == 0


def test_row_digest_tells_null_from_text(spark):
    made = spark.createDataFrame([(None, "é"), (12, None), (1, "-")], "a long, b string")
    assert [r[0] for r in made.select(row_digest("a", "b")).collect()] == [sha("-2:é"), sha("2:12-"), sha("1:11:-")]


def test_an_empty_table_has_no_nodes(spark):
    proved, log = prove(spark.createDataFrame([], SCHEMA), "digest", "part", "id")
    assert proved.collect() == [] and log.collect() == []
