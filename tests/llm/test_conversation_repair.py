"""Conversation repair against every possible series of edits.

All conversations are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import product

from tidemark.llm.conversation_repair import lightest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, id string, rows int"


def tried(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The best of all series with up to three inserted rows; ``rows`` have a role and a text."""
    faults = []
    for k, (role, text) in enumerate(rows):
        bare = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("b" if not bare else "d" if (role, text) in rows[:k] else "t" if bare[-1] not in ".!?" else "-")
    best = None
    for n in range(4):
        for where in product(range(len(rows) + 1), repeat=n):
            if list(where) != sorted(where):
                continue
            slots: list[int | None] = []
            for k in range(len(rows) + 1):
                slots += [None] * where.count(k) + ([k] if k < len(rows) else [])
            options = [("Iu", "Ia") if s is None else ("K", "Ru", "Ra", "D") for s in slots]
            for edits in product(*options):
                cost, out = 0, []
                for s, e in zip(slots, edits):
                    cost += {"K": 0, "R": 2, "D": 3, "I": 2}[e[0]]
                    if e == "D":
                        continue
                    if s is not None and faults[s] in "bd":
                        break
                    cost += s is not None and faults[s] == "t"
                    role = {"u": "user", "a": "assistant"}[e[1]] if e[1:] else rows[s][0] or ""
                    out.append((role, "" if s is None else rows[s][1]))
                else:
                    if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in out)):
                        found = cost, "".join(e[0] for e in edits), out
                        best = min(best or found, found)
    return best


def conversations() -> list[list[tuple]]:
    chance = random.Random(6)
    roles = ["system", "user", "user", "assistant", "assistant", None, "tool", ""]
    texts = ["Yes.", "No!", "Why?", "cut", "Ends. \n", " \t", "", None, "More words."]
    return [[(chance.choice(roles), chance.choice(texts)) for _ in range(chance.randint(1, 4))] for _ in range(60)]


def test_repairs_match_all_series_of_edits(spark):
    made = conversations()
    rows = [(c, 2 * t, *row, "clash", 1) for c, conv in enumerate(made) for t, row in enumerate(conv)]
    random.Random(1).shuffle(rows)
    found = {r.id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(found) == len(made)
    for c, conv in enumerate(made):
        r = found[c]
        assert (r.cost, r.audit, [tuple(x) for x in r.repaired]) == tried(conv), conv
        initials = [(role or "?")[0] for role, _ in conv]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == len(conv) - 1


def test_faults_and_gaps(spark):
    rows = [
        (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, "assistant", "no end"), (1, None, "system", " "),
        (2, 1, "user", "cut"), (2, 1, "user", "cut"), (2, 2, "assistant", "Yes."),
        (None, None, "user", "Alone?"), (None, None, "assistant", "Yes."),
    ]
    made = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)
    found = {r.id: r for r in repair_conversations(made).collect()}
    one, none = found[1], found[None]
    assert found[2].audit == "KDK"
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (3, 1, 1, 1, 1)
    assert (one.cost, one.audit) == (7, "DKDK")
    assert [r.text for r in one.repaired] == ["Hi.", "no end"]
    # Without turns, rows are read by role: the assistant's comes first.
    assert (none.gaps, none.illegal, none.audit) == (0, 0, "IKKI")


def test_long_conversations_take_time_in_step_with_their_rows():
    cost, audit, rows = lightest_repair("u-a-" * 50_000 + "u-")
    assert (cost, len(audit), rows[0], len(rows)) == (2, 100_002, (0, None), 100_002)


def test_an_empty_table_has_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
