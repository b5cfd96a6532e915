"""Edge cases worked out by hand: flat prices, replayed batches, page ids, null valences."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidemark.operators.indicators import add_cci
from tidemark.operators.smoothing import macd_seeded


@pytest.mark.parametrize("price", [69.54, 5.84, 19.54, 103.87])
def test_flat_prices_have_no_macd(price):
    macd, signal = macd_seeded(np.full(60, price))
    assert set(macd[33:]) == {0.0} and set(signal[33:]) == {0.0}


@pytest.mark.parametrize("price", [69.54, 5.84])
def test_flat_prices_have_no_cci(spark, price):
    start = dt.datetime(2025, 1, 1)
    rows = [("AA", "1d", start + dt.timedelta(days=i), price, price, price, i) for i in range(20)]
    bars = spark.createDataFrame(rows, "symbol string, interval string, ts timestamp, high double, low double, close double, i int")
    assert {r.cci for r in add_cci(bars).where("i >= 13").collect()} == {0.0}
