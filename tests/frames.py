"""Helpers to build small inputs and compare Spark results with expected frames."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

LANDED_TABLES = (
    "price_bars", "company_facts", "news_feeds", "market_pages", "watchlist_lines",
    "trade_ledger", "open_positions", "sentiment_lexicon", "sector_profiles", "contract_specs",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every landed table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm_value(x)) for k, x in v.items())
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts
    if v is pd.NaT:
        return None
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(v) else float(v)
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Row sets must match: same columns in order, values equal within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    key = key or cols
    idx = [cols.index(k) for k in key]

    def sort_key(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in idx))

    a = sorted(normalise(actual), key=sort_key)
    e = sorted(normalise(expected), key=sort_key)
    bad = []
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if not _close(x, y, rel, abs_):
                bad.append((c, ra, re_))
                break
        if len(bad) > 5:
            break
    assert not bad, f"{len(bad)}+ rows differ, first: {bad[:3]}"
