"""The composite indicator tables agree with the single-indicator jobs column by column."""

from __future__ import annotations

import pytest

from frames import assert_same_rows
from tidemark.plans import indicators as P

KEY = ["symbol", "interval", "ts"]

#: (table column, job, job column) for columns taken from single-indicator jobs.
PARTS = [
    ("sma_20", P.moving_averages, "sma_20"),
    ("ema_50", P.ema_series, "ema_50"),
    ("rsi", P.rsi_ewm, "rsi"),
    ("macd", P.macd_ewm, "macd"),
    ("macd_signal", P.macd_ewm, "macd_signal"),
    ("fast_k", P.stochastic_fast, "fast_k"),
    ("fast_d", P.stochastic_fast, "fast_d"),
    ("bb_upper", P.bollinger_bands, "bb_upper"),
    ("bb_lower", P.bollinger_bands, "bb_lower"),
    ("atr", P.atr_zero_filled, "atr"),
]


@pytest.mark.parametrize("table,interval", [(P.momentum_indicators, "1d"), (P.reversion_indicators, "1h")])
def test_tables_match_parts(spark, tiny_root, table, interval):
    got = table(spark, tiny_root, interval=interval)
    for col, job, job_col in PARTS:
        part = job(spark, tiny_root, interval=interval).select(*KEY, job_col)
        assert_same_rows(got.select(*KEY, col).toPandas(), part.toPandas(), key=KEY)


def test_momentum_extras_match_parts(spark, tiny_root):
    got = P.momentum_indicators(spark, tiny_root)
    for col, job in [("sma_5", P.moving_averages), ("volume_sma", P.volume_sma), ("short_mom", P.roc_momentum)]:
        part = job(spark, tiny_root).select(*KEY, col)
        assert_same_rows(got.select(*KEY, col).toPandas(), part.toPandas(), key=KEY)
