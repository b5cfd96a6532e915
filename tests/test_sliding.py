"""Sliding windows on arrays give what the window expressions give, on every bar."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from frames import assert_same_rows
from tidemark.operators import indicator_tables as tables
from tidemark.operators import indicators as ind
from tidemark.operators.smoothing import add_smoothed

KEY = ["symbol", "interval", "ts"]
NAMES = [
    "returns", "volatility", "bollinger", "roc_momentum", "stochastic_slow", "stochastic_fast",
    "williams_r", "cci", "obv", "volume_sma", "sma_5", "sma_200",
]


@pytest.fixture(scope="module")
def bars(spark):
    """Made-up bars: a moving price that stands still for a while, a flat one, and a very short history."""
    chance, rows = np.random.default_rng(3), []
    for symbol, n in (("MOVES", 260), ("FLAT", 60), ("SHORT", 3)):
        close = 50 + np.cumsum(chance.integers(-50, 51, n) / 100) * (symbol != "FLAT")
        close[70:110] = close[70:71]
        for k, c in enumerate(close.tolist()):
            half = 0.0 if symbol == "FLAT" or 70 <= k < 110 else 0.25
            ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=k)
            rows.append((symbol, "1d", ts, c, c + half, c - half, c, c, None if k == 130 else 100 + k))
    names = "open double, high double, low double, close double, adj_close double, volume long"
    return spark.createDataFrame(rows[::-1], f"symbol string, interval string, ts timestamp, {names}")


def test_arrays_match_window_expressions(bars):
    want = ind.with_bar_number(bars)
    for add in (
        ind.add_returns, ind.add_rolling_volatility, ind.add_bollinger, ind.add_roc_momentum, ind.add_stochastic_slow,
        ind.add_stochastic_fast, ind.add_williams_r, ind.add_cci, ind.add_obv, ind.add_volume_sma,
    ):
        want = add(want)
    want = ind.add_sma(want, (5, 200)).drop("i")
    # roc and mom lack their first bars in both; the order of columns is free.
    got = add_smoothed(bars, NAMES).select(want.columns)
    assert_same_rows(got.toPandas(), want.toPandas(), key=KEY)


@pytest.mark.parametrize("table", [tables.forecast_features, tables.momentum_indicators, tables.screen_indicators])
def test_tables_evaluate_no_sliding_frames(bars, table):
    """A sliding frame is visited in full for every bar, which is most of the time of a wide table."""
    plan = table(bars)._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RowFrame, -" not in plan
