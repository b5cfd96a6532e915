"""Repair of conversations whose rows are missing, repeated, cut off or in the wrong role.

A repaired conversation has an optional system row, then users and assistants in turn,
ending with an assistant; or no rows at all.  Rows are kept, given another role, deleted
or inserted, at the least cost.

The search is Knuth's: an item says how the rows from some place on can be repaired if
the rows before ended in a given role.  A deduction joins one edit and the item of the
rest after it, and its weight is the sum of both.  An agenda hands out items by weight,
lightest first.  No deduction gives less than what it is made from, so an item is final
when it leaves the agenda, and the search stops with the item for the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}

#: Role initials that lead to a state, each with the state before; a conversation may end in START or "a".
START = ""
BEFORE = {START: [], "s": [(START, "s")], "u": [(START, "u"), ("s", "u"), ("a", "u")], "a": [("u", "a")]}
ENDS = (START, "a")

#: Conversations of up to so many rows are remembered by their roles and faults.
REMEMBERED_ROWS = 32

SPACE = " \t\n\x0b\f\r"
PLAN = "struct<cost long, audit string, rows array<struct<at int, role string>>>"


def lightest_repair(shape: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits and rows of the cheapest repair; of equal cost, the edits that come first as text.

    ``shape`` has two characters a row: the role's initial, and ``b`` (blank), ``d``
    (repeated), ``t`` (cut off) or ``-``.  Edits are Keep, Relabel (``R``), Delete and Insert.
    A repaired row is where the old one stood, None if inserted, and its new role, None if kept.

    Items weigh (cost, rows covered, first edit).  Rows covered put an item after those that
    it can be made from at no cost; the first edit settles ties, as it determines what follows.
    """
    n = len(shape) // 2
    agenda = [(0, 0, "", state, None) for state in ENDS]
    final: dict[tuple[int, str], tuple[int, str, tuple[int, str] | None]] = {}
    while (n, START) not in final:
        cost, covered, edit, state, rest = heappop(agenda)
        item = covered, state
        if item in final:
            continue
        final[item] = cost, edit, rest
        for before, role in BEFORE[state]:
            if role in ROLES:
                heappush(agenda, (cost + INSERT, covered, "I", before, item))
        if covered == n:
            continue
        own, fault = shape[2 * (n - covered - 1) : 2 * (n - covered)]
        heappush(agenda, (cost + DELETE, covered + 1, "D", state, item))
        if fault in "bd":
            continue
        kept = cost + CUT_OFF * (fault == "t")
        for before, role in BEFORE[state]:
            if role == own:
                heappush(agenda, (kept, covered + 1, "K", before, item))
            if role in ROLES:
                heappush(agenda, (kept + RELABEL, covered + 1, "R", before, item))
    edits, rows, item = [], [], (n, START)
    total = final[item][0]
    while rest := final[item][2]:
        edit = final[item][1]
        edits.append(edit)
        if edit != "D":
            rows.append((None if edit == "I" else n - item[0], None if edit == "K" else ROLES[rest[1]]))
        item = rest
    return total, "".join(edits), rows


def _plans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    row = pa.struct([("at", pa.int32()), ("role", pa.string())])
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("rows", pa.list_(row))])
    remembered = lru_cache(100_000)(lightest_repair)
    for batch in batches:
        shapes = batch.to_pylist()
        yield pa.array([(remembered if len(s) <= 2 * REMEMBERED_ROWS else lightest_repair)(s) for s in shapes], kind)


def repair_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: what is wrong with it, and how it reads when repaired.

    ``gaps`` counts turn numbers that are missing between the first and the last;
    ``blank``, ``duplicate`` (role and text seen before) and ``truncated`` (does not end in
    ``.!?``) count rows by their first fault; ``illegal`` counts neighbours whose roles may not
    follow each other.  ``cost`` and ``audit`` are those of :func:`lightest_repair`, and
    ``repaired`` has the rows as ``role, text``; inserted ones have an empty text.

    Rows are read by turn, nulls first, then by role and text.  A null text is blank, a null
    role fits nowhere, and a null id is a conversation of its own.  Other columns are left out.
    A conversation is repaired as a whole, so its rows have to fit in a task, as they do in the
    training example that they become; time and memory grow in step with their number.
    """
    named = rows.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    ).repartition("id")
    seen = Window.partitionBy("id", "role", "text").orderBy("turn")
    written = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(written == "", "b")
        .when(F.col("copy") > 1, "d")
        .when(~F.right(written, F.lit(1)).isin(*".!?"), "t")
        .otherwise("-")
    )
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    whole = (
        named.withColumn("copy", F.row_number().over(seen))
        .withColumns({"fault": fault, "initial": initial})
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "initial", "fault"))).alias("rows"),
            *(F.count_if(F.col("fault") == f).alias(n) for f, n in zip("bdt", ("blank", "duplicate", "truncated"))),
            F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"),
        )
    )
    turns = F.array_distinct(F.filter(F.col("rows.turn"), lambda t: t.isNotNull()))
    pairs = F.aggregate(
        "rows",
        F.struct(F.lit("").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, r: F.struct(
            r["initial"].alias("last"),
            (a["n"] + (~F.concat(a["last"], r["initial"]).isin("su", "ua", "au", "s", "u", "a", "?")).cast("long")).alias("n"),
        ),
    )
    shape = F.array_join(F.transform("rows", lambda r: F.concat(r["initial"], r["fault"])), "")
    planned = whole.withColumns({"gaps": F.col("span") - F.size(turns), "illegal": pairs["n"], "plan": F.arrow_udf(_plans, PLAN)(shape)})

    def row(step):
        old = F.get("rows", step["at"])
        return F.struct(
            F.coalesce(step["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text")
        )

    return planned.select(
        "id", "gaps", "blank", "duplicate", "truncated", "illegal",
        "plan.cost", "plan.audit", F.transform("plan.rows", row).alias("repaired"),
    )
