"""Parsing of landed JSON, HTML and watchlist lines (all inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tidemark import schemas
from tidemark.sources import fundamentals, watchlist

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_fundamentals_types_defaults_and_newest(spark):
    rows = [
        (1, "AAA", T, '{"sector": "Technology", "trailingPE": NaN, "forwardPE": "12", "pegRatio": 0.5, '
                      '"priceToBook": "Infinity", "debtToEquity": null, "beta": 1e999}'),
        (2, "AAA", T - dt.timedelta(days=1), '{"sector": "Energy", "trailingPE": 9}'),
        (3, "BBB", T, '[1, 2]'),
        (4, "CCC", T, '{"trailingPE": 1'),
        (5, "DDD", T, '{"currentRatio": 2.5, "returnOnEquity": -0.1}'),
    ]
    facts = spark.createDataFrame(rows, schemas.COMPANY_FACTS)
    out = {r.symbol: r for r in fundamentals.current_fundamentals(facts).collect()}
    assert set(out) == {"AAA", "DDD"}
    a = out["AAA"]
    assert a.sector == "Technology" and a.pe_ratio is None and a.forward_pe is None
    assert a.peg_ratio == 0.5 and a.price_to_book is None and a.beta == 1.0
    d = out["DDD"]
    assert d.sector == "Unknown" and d.current_ratio == 2.5 and d.return_on_equity == -0.1


def test_watchlist_cleaning(spark):
    rows = [(1, "l", " aapl\t"), (2, "l", "\r\n"), (3, "l", "msft\r"), (4, "l", "msft"), (5, "l", "b rk")]
    out = watchlist.watchlist_symbols(spark.createDataFrame(rows, schemas.WATCHLIST_LINES)).orderBy("line_id")
    assert [r.symbol for r in out.collect()] == ["AAPL", "MSFT", "MSFT", "B RK"]
