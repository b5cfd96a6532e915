"""Missing sessions against a plain search over made-up bars."""

from __future__ import annotations

import random

from builders import landed_bar, landed_bars
from tidemark.sources.bars import missing_sessions


def plain_gaps(held, refused):
    """``(symbol, first, last, missing, rejected)`` from sets of bar numbers per symbol."""
    spans = {s: (min(days), max(days)) for s, days in held.items() if days}
    sessions = []
    for day in range(60):
        trading = [s for s, (a, b) in spans.items() if a <= day <= b]
        if 2 * sum(day in held[s] for s in trading) > len(trading):
            sessions.append(day)
    found = set()
    for s, (a, b) in spans.items():
        run = []
        for day in [d for d in sessions if a <= d <= b] + [None]:
            if day is not None and day not in held[s]:
                run.append(day)
            elif run:
                found.add((s, run[0], run[-1], len(run), sum(d in refused[s] for d in run)))
                run = []
    return found


def test_gaps_equal_a_plain_search(spark):
    rnd = random.Random(3)
    held, refused, rows = {}, {}, []
    for symbol in "ABCDEFG":
        begin, end = rnd.randrange(20), rnd.randrange(35, 60)
        held[symbol] = {d for d in range(begin, end) if rnd.random() < (0.7 if d % 7 < 5 else 0.1)}
        refused[symbol] = {d for d in range(60) if d not in held[symbol] and rnd.random() < 0.3}
        rows += [landed_bar(symbol, d, 10.0) for d in held[symbol]]
        rows += [landed_bar(symbol, d, 10.0, high=1.0, fetch_id=2) for d in refused[symbol] | set(list(held[symbol])[:3])]
    rows.append(landed_bar("only rejected", 5, 10.0, high=1.0))
    first = landed_bar("A", 0, 1.0)[2]
    gaps = missing_sessions(landed_bars(spark, rows + rows[:40])).collect()
    day = lambda ts: (ts - first.replace(tzinfo=None)).days
    assert {(r.symbol, day(r.first_ts), day(r.last_ts), r.missing, r.rejected) for r in gaps} == plain_gaps(held, refused)
    assert len(gaps) > 20
    assert missing_sessions(landed_bars(spark, [])).count() == 0
