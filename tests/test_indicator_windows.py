"""Window indicators on made-up series against brute-force pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from builders import landed_bars, series_rows
from tidemark.operators import indicators as ind
from tidemark.sources.bars import curate_bars


def _series(spark, closes, **kw):
    return ind.with_bar_number(curate_bars(landed_bars(spark, series_rows("A", closes, **kw))))


def test_obv_example(spark):
    df = _series(spark, [10, 11, 10, 12, 13, 12], volume=None)
    rows = curate_bars(landed_bars(spark, [
        r[:8] + ((i + 1) * 100,) + r[9:] for i, r in enumerate(series_rows("A", [10, 11, 10, 12, 13, 12]))
    ]))
    out = ind.add_obv(ind.with_bar_number(rows)).orderBy("ts").select("obv").collect()
    assert [r.obv for r in out] == [100, 300, 0, 400, 900, 300]
    assert df.count() == 6


def test_windows_match_pandas(spark):
    rng = np.random.default_rng(5)
    closes = list(np.round(50 + np.cumsum(rng.normal(size=60)), 2))
    df = _series(spark, closes)
    df = ind.add_sma(df, (5, 20))
    df = ind.add_bollinger(df)
    df = ind.add_williams_r(df)
    df = ind.add_cci(df)
    df = ind.add_stochastic_fast(df)
    got = df.orderBy("ts").toPandas()
    c = pd.Series(closes)
    hi, lo = c + 1, c - 1
    assert got.sma_5.to_numpy() == pytest.approx(c.rolling(5).mean().to_numpy(), nan_ok=True)
    assert got.bb_upper.to_numpy() == pytest.approx(
        (c.rolling(20).mean() + 2 * c.rolling(20).std(ddof=0)).to_numpy(), nan_ok=True)
    hh, ll = hi.rolling(14).max(), lo.rolling(14).min()
    assert got.willr.to_numpy() == pytest.approx((-100 * (hh - c) / (hh - ll)).to_numpy(), nan_ok=True)
    k = 100 * (c - ll) / (hh - ll)
    assert got.fast_k.to_numpy() == pytest.approx(k.to_numpy(), nan_ok=True)
    assert got.fast_d.to_numpy() == pytest.approx(k.rolling(3).mean().to_numpy(), nan_ok=True)
    tp = (hi + lo + c) / 3
    mad = tp.rolling(14).apply(lambda x: np.mean(np.abs(x - x.mean())), raw=True)
    cci = (tp - tp.rolling(14).mean()) / (0.015 * mad)
    assert got.cci.to_numpy() == pytest.approx(cci.to_numpy(), nan_ok=True)


def test_flat_range_rules(spark):
    df = _series(spark, [5.0] * 20, high=5.0, low=5.0)
    df = ind.add_stochastic_slow(ind.add_stochastic_fast(ind.add_williams_r(df)))
    got = df.orderBy("ts").collect()
    assert got[19].willr == 0.0
    assert got[19].fast_k is None and got[19].fast_d is None
    assert got[19].stoch_k == 0.0 and got[19].stoch_d == 0.0


def test_labels_and_known_flags(spark):
    df = ind.add_direction_labels(_series(spark, [11, 12, 12, 11, 13, 14, 15]))
    got = df.orderBy("ts").collect()
    assert [r.label_1 for r in got] == [1, 0, 0, 1, 1, 1, 0]
    assert [r.known_1 for r in got] == [True] * 6 + [False]
    assert [r.known_5 for r in got] == [True, True, False, False, False, False, False]
    assert [r.label_5 for r in got][:2] == [1, 1]


def test_symbols_do_not_affect_each_other(spark):
    a = series_rows("A", [10, 11, 12, 13, 14, 15])
    b = series_rows("B", [100, 90, 80, 70, 60, 50])
    both = ind.add_sma(ind.with_bar_number(curate_bars(landed_bars(spark, a + b))), (3,))
    alone = ind.add_sma(ind.with_bar_number(curate_bars(landed_bars(spark, a))), (3,))
    pick = both.where("symbol = 'A'").orderBy("ts").select("sma_3").collect()
    assert pick == alone.orderBy("ts").select("sma_3").collect()
