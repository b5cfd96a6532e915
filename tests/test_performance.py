"""Ledger analytics on a hand-worked ledger (trades made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tidemark import schemas
from tidemark.operators import performance as perf

T0 = dt.datetime(2025, 3, 3, 9, tzinfo=dt.timezone.utc)


def trade(i, pl, pct, buy_h, sell_h, ticker="AAA", portfolio="p1", strategy="momentum",
          paper=True, reason=None, qty=10.0):
    return (i, ticker, T0 + dt.timedelta(hours=buy_h), 10.0, T0 + dt.timedelta(hours=sell_h),
            10.0 + pl / qty, float(pl), None if pct is None else float(pct), paper, portfolio,
            strategy, qty, reason)


def example(spark):
    rows = [trade(1, 100, 2, 0, 1), trade(2, -300, -6, 2, 3), trade(3, 50, 1, 4, 5), trade(4, 400, 8, 6, 7)]
    return spark.createDataFrame(rows, schemas.TRADE_LEDGER)


def test_performance_example(spark):
    r = perf.performance_stats(example(spark)).first()
    assert r.total_trades == 4 and r.win_rate == 0.75
    assert r.sharpe == pytest.approx(3.458616, rel=1e-6)
    assert r.equity_low_pct == pytest.approx(-0.8)
    assert r.avg_return == pytest.approx(0.0125)


def test_summary_example(spark):
    r = perf.trade_summary(example(spark)).first()
    assert (r.total_profit, r.final_balance, r.total_trades, r.win_rate, r.worst_trade) == (
        250.0, 100250.0, 4, 0.75, -300.0)


def test_sharpe_needs_two_returns(spark):
    one = spark.createDataFrame([trade(1, 100, 2, 0, 1)], schemas.TRADE_LEDGER)
    assert perf.performance_stats(one).first().sharpe is None


def test_loss_limit_counts_exits_before_entry_same_day(spark):
    rows = [
        trade(1, -300, -3, 0, 1), trade(2, -200, -2, 1.5, 2),
        trade(3, 10, 1, 2, 4),      # entry at 11:00, exit at the same instant counts first
        trade(4, 10, 1, 16, 17),    # next UTC day starts again
    ]
    out = {r.id: r for r in perf.loss_limit_gate(spark.createDataFrame(rows, schemas.TRADE_LEDGER)).collect()}
    assert out[3].day_pl == -500.0 and out[3].blocked
    assert out[2].day_pl == -300.0 and not out[2].blocked
    assert out[4].day_pl == 0.0


def test_adaptive_risk_matches_plain_loop(spark):
    import random

    rnd = random.Random(4)
    rows = [trade(i, rnd.choice([-100, 50, 200]), rnd.choice([-2.0, 0.5, 3.0, None]), i, i + 0.5)
            for i in range(60)]
    out = perf.adaptive_risk(spark.createDataFrame(rows, schemas.TRADE_LEDGER)).orderBy("seq").collect()
    base, expected = 0.01, []
    for k in range(60):
        window = rows[max(0, k - 19):k + 1]
        wins = sum(1 for r in window if r[6] > 0) / len(window)
        pcts = [r[7] for r in window if r[7] is not None]
        avg = sum(pcts) / len(pcts) if pcts else 0.0
        f = 0.9 if (wins < 0.4 or avg < -0.5) else 1.1 if (wins > 0.6 and avg > 1) else 1.0
        base = min(max(base * f, 0.005), 0.02)
        expected.append(base)
    assert [r.base_risk for r in out] == pytest.approx(expected)


def test_composed_clamp_equals_stepwise():
    import numpy as np

    rng = np.random.default_rng(9)
    for _ in range(200):
        f = rng.choice([0.9, 1.0, 1.1], size=rng.integers(1, 30))
        x = float(rng.uniform(0.004, 0.021))
        a, lo, hi = perf.compose_clamped(f)
        assert min(max(x * a, lo), hi) == pytest.approx(perf.clamped_products(f, start=x)[-1])


def test_adaptive_risk_chains_across_months(spark):
    import random

    rnd = random.Random(8)
    rows = [trade(i, rnd.choice([-100, 60, 300]), rnd.choice([-2.0, 0.4, 3.0, None]), i * 240, i * 240 + 3)
            for i in range(45)]
    out = perf.adaptive_risk(spark.createDataFrame(rows, schemas.TRADE_LEDGER)).orderBy("seq").collect()
    factors = []
    for k in range(45):
        window = rows[max(0, k - 19):k + 1]
        wins = sum(1 for r in window if r[6] > 0) / len(window)
        pcts = [r[7] for r in window if r[7] is not None]
        avg = sum(pcts) / len(pcts) if pcts else 0.0
        factors.append(0.9 if (wins < 0.4 or avg < -0.5) else 1.1 if (wins > 0.6 and avg > 1) else 1.0)
    assert [r.base_risk for r in out] == pytest.approx(list(perf.clamped_products(factors)))
