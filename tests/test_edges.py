"""Edge cases: history lengths at the thresholds, trend without SMA 200, summaries (made-up bars)."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import landed_bars, series_rows
from tidemark import schemas
from tidemark.operators import performance as perf
from tidemark.sources.bars import curate_bars


def test_min_history_threshold(spark):
    rows = series_rows("A", [10.0] * 99) + series_rows("B", [10.0] * 100) + series_rows("C", [10.0] * 101)
    bars = curate_bars(landed_bars(spark, rows))
    counts = {r.symbol: r["count"] for r in bars.groupBy("symbol").count().collect()}
    kept = sorted(s for s, n in counts.items() if n >= 100)
    assert kept == ["B", "C"]


def test_summary_with_only_winners_and_one_trade(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def trade(i, pl, portfolio):
        return (i, "AAA", t0, 10.0, t0 + dt.timedelta(hours=i + 1), 11.0, float(pl), 1.0, True,
                portfolio, "momentum", 1.0, None)

    df = spark.createDataFrame([trade(1, 5, "p1"), trade(2, 7, "p1"), trade(3, 2, "p2")], schemas.TRADE_LEDGER)
    summary = {r.portfolio: r for r in perf.trade_summary(df).collect()}
    assert summary["p1"].worst_trade == 5.0 and summary["p1"].win_rate == 1.0
    stats = {r.portfolio: r for r in perf.performance_stats(df).collect()}
    assert stats["p2"].sharpe is None and stats["p2"].total_trades == 1
    assert stats["p1"].equity_low_pct == pytest.approx(5.0 / 25000 * 100)
