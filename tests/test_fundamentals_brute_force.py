"""Current fundamentals against a brute-force Python parse of the landed snapshots."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from tidemark.plans import screen

KEYS = {
    "trailingPE": "pe_ratio", "forwardPE": "forward_pe", "pegRatio": "peg_ratio",
    "priceToBook": "price_to_book", "debtToEquity": "debt_to_equity", "currentRatio": "current_ratio",
    "profitMargins": "profit_margin", "returnOnEquity": "return_on_equity", "beta": "beta",
}


def expected(root):
    facts = pd.read_parquet(f"{root}/company_facts.parquet")
    parsed = []
    for r in facts.itertuples():
        try:
            obj = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        parsed.append((r.symbol, r.fetched_at, r.facts_id, obj))
    newest = {}
    for sym, ts, fid, obj in sorted(parsed, key=lambda t: (t[1], t[2])):
        newest[sym] = obj
    out = {}
    for sym, obj in newest.items():
        row = {"sector": obj.get("sector") if obj.get("sector") is not None else "Unknown"}
        for key, col in KEYS.items():
            v = obj.get(key)
            ok = isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)
            row[col] = float(v) if ok else None
        if row["beta"] is None:
            row["beta"] = 1.0
        out[sym] = row
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fundamentals_match_python_parse(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = expected(root)
    got = {r.symbol: r for r in screen.fundamentals_ingest(spark, root).collect()}
    assert set(got) == set(want)
    for sym, row in want.items():
        g = got[sym]
        assert g.sector == row["sector"], sym
        for col in KEYS.values():
            assert g[col] == (pytest.approx(row[col]) if row[col] is not None else None), (sym, col)
