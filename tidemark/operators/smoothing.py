"""Recursive smoothers: EMA, Wilder averages, RSI, MACD, ATR and ADX.

All of these follow ``y[i] = (1 - a) * y[i-1] + a * x[i]`` from a seed, which no
built-in window aggregate expresses.  :func:`add_smoothed` runs them in one
pass over whole series: each series is sorted by ``ts`` and the recurrences run
on whole arrays, as do the sliding windows of
:mod:`tidemark.operators.sliding` that a table needs beside them.  A series is
one symbol at one bar interval after deduplication, so its length is bounded
by the calendar (one row per bar period), not by how much data landed.

Two families seed differently and are kept apart on purpose: the screen and
forecast variants seed with simple means and report NULL during warm-up; the
trading variants start from the first bar (and the zero-filled ATR reports 0).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.operators import sliding
from tidemark.operators.indicators import SERIES_KEYS, SMA_PERIODS
from tidemark.operators.series import SeriesFunction, map_series

NAN = float("nan")
PRICES = ("high", "low", "close")


def _ewm(x: np.ndarray, alpha: float) -> np.ndarray:
    """``y[0] = x[0]``, ``y[i] = (1 - alpha) * y[i-1] + alpha * x[i]``.

    Computed as a prefix scan in log2(n) vectorised steps: after the step with
    shift ``s``, ``y[i]`` holds the recurrence's terms from ``i - 2s + 1`` to
    ``i``.  Each step only multiplies by powers of ``1 - alpha`` (at most 1), so
    rounding errors do not grow.  Inputs with NaN use pandas' recurrence.
    """
    x = np.asarray(x, dtype=float)
    if len(x) == 0:
        return x.copy()
    if np.isnan(x).any():
        return pd.Series(x).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    y = alpha * x
    y[0] = x[0]
    shift, factor = 1, 1.0 - alpha
    while shift < len(y):
        y[shift:] = y[shift:] + factor * y[:-shift]
        shift *= 2
        factor *= factor
    return y


def _seeded(x: np.ndarray, alpha: float, seed_at: int, seed: float) -> np.ndarray:
    """Recurrence started at index ``seed_at`` with value ``seed``; NaN before."""
    out = np.full(len(x), NAN)
    if len(x) > seed_at:
        tail = np.asarray(x[seed_at:], dtype=float).copy()
        tail[0] = seed
        out[seed_at:] = _ewm(tail, alpha)
    return out


def _diff(x: np.ndarray) -> np.ndarray:
    d = np.full(len(x), NAN)
    if len(x) > 1:
        d[1:] = x[1:] - x[:-1]
    return d


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    """``max(h - l, |h - prev c|, |l - prev c|)`` from bar 1; NaN on bar 0."""
    tr = np.full(len(close), NAN)
    if len(close) > 1:
        pc = close[:-1]
        h, lo = high[1:], low[1:]
        tr[1:] = np.maximum.reduce([h - lo, np.abs(h - pc), np.abs(lo - pc)])
    return tr


def ema(close: np.ndarray, span: int, first: int = 0) -> np.ndarray:
    """EMA seeded with the first close; NaN before bar ``first`` (masked warm-up)."""
    y = _ewm(np.asarray(close, dtype=float), 2.0 / (span + 1))
    if first:
        y[:first] = NAN
    return y


def rsi_wilder(close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder RSI seeded with the mean gain and loss of changes 1..n; 0 when flat."""
    d = _diff(close)
    out = np.full(len(close), NAN)
    if len(close) <= n:
        return out
    gain, loss = np.clip(d, 0, None), np.clip(-d, 0, None)
    g = _seeded(gain, 1.0 / n, n, float(np.mean(gain[1:n + 1])))
    l_ = _seeded(loss, 1.0 / n, n, float(np.mean(loss[1:n + 1])))
    total = g + l_
    with np.errstate(invalid="ignore", divide="ignore"):
        out = np.where(total == 0, 0.0, 100.0 * g / total)
    out[:n] = NAN
    return out


def rsi_ewm(close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder RSI started at zero on bar 0; from bar ``n - 1``; 100 when the loss average is 0."""
    d = _diff(close)
    gain, loss = np.clip(d, 0, None), np.clip(-d, 0, None)
    if len(close):
        gain[0] = loss[0] = 0.0
    g, l_ = _ewm(gain, 1.0 / n), _ewm(loss, 1.0 / n)
    with np.errstate(invalid="ignore", divide="ignore"):
        out = np.where(l_ == 0, 100.0, 100.0 * g / (g + l_))
    out[: n - 1] = NAN
    return out


def macd_seeded(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    """MACD whose averages are seeded with simple means on bar ``slow - 1``.

    Fast EMA seed: mean of closes ``slow - fast .. slow - 1``; slow EMA seed: mean
    of closes ``0 .. slow - 1``; signal seed on bar ``slow + signal - 2``: mean of
    MACD since bar ``slow - 1``.  Both outputs are NaN before that bar.

    Prices are taken relative to the first one, which leaves MACD as it is and makes
    it exactly 0 where the price never moves.
    """
    c = np.asarray(close, dtype=float)
    known = c[np.isfinite(c)]
    c = c - known[0] if len(known) else c
    start, sig_at = slow - 1, slow + signal - 2
    m = np.full(len(c), NAN)
    s = np.full(len(c), NAN)
    if len(c) > start:
        f_line = _seeded(c, 2.0 / (fast + 1), start, float(np.mean(c[slow - fast:slow])))
        s_line = _seeded(c, 2.0 / (slow + 1), start, float(np.mean(c[:slow])))
        m = f_line - s_line
    if len(c) > sig_at:
        s = _seeded(m, 2.0 / (signal + 1), sig_at, float(np.mean(m[start:sig_at + 1])))
    m = m.copy()
    m[: min(sig_at, len(m))] = NAN
    return m, s


def macd_ewm(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    """MACD of EMAs started on the first close; line from bar ``slow - 1``, signal from ``slow + signal - 2``."""
    c = np.asarray(close, dtype=float)
    start, sig_at = slow - 1, slow + signal - 2
    line = _ewm(c, 2.0 / (fast + 1)) - _ewm(c, 2.0 / (slow + 1))
    sig = np.full(len(c), NAN)
    if len(c) > start:
        sig[start:] = _ewm(line[start:], 2.0 / (signal + 1))
    line = line.copy()
    line[: min(start, len(line))] = NAN
    sig[: min(sig_at, len(sig))] = NAN
    return line, sig


def atr_wilder(high, low, close, n: int = 14) -> np.ndarray:
    """Wilder ATR seeded with the mean of true ranges 1..n; NaN before bar n."""
    tr = true_range(high, low, close)
    if len(tr) <= n:
        return np.full(len(tr), NAN)
    return _seeded(tr, 1.0 / n, n, float(np.mean(tr[1:n + 1])))


def atr_zero_filled(high, low, close, n: int = 14) -> np.ndarray:
    """ATR counting bar 0's range, seeded on bar ``n - 1``; 0 (not NULL) during warm-up."""
    tr = true_range(high, low, close)
    if len(tr):
        tr[0] = high[0] - low[0]
    out = np.zeros(len(tr))
    if len(tr) >= n:
        out[n - 1:] = _seeded(tr, 1.0 / n, n - 1, float(np.mean(tr[:n])))[n - 1:]
    return out


def adx(high, low, close, n: int = 14) -> np.ndarray:
    """Average directional index; NaN before bar ``2n - 1``.

    Directional movements and true range are summed over bars 1..n-1 and then
    smoothed by ``S = S - S/n + x``; DX comes from the two directional indices,
    and ADX is the Wilder average of DX seeded with a ``n``-th of the sum of DX over
    bars ``n .. 2n - 1``.  Where DX is undefined (a zero divisor) it adds nothing to the
    seed, and later ADX keeps its value; a price that never moves gives 0.
    """
    h, lo = np.asarray(high, dtype=float), np.asarray(low, dtype=float)
    size = len(h)
    out = np.full(size, NAN)
    seed_at, first = n - 1, 2 * n - 1
    if size <= first:
        return out
    up, dn = _diff(h), -_diff(lo)
    pdm = np.where((up > dn) & (up > 0), up, 0.0)
    mdm = np.where((dn > up) & (dn > 0), dn, 0.0)
    tr = true_range(h, lo, np.asarray(close, dtype=float))

    def smooth(x):
        # S[n-1] = sum of x[1..n-1]; S[i] = S[i-1] * (n-1)/n + x[i].  Scaled by 1/n
        # this is an EMA with alpha 1/n, and the DI ratios do not depend on scale.
        return _seeded(x, 1.0 / n, seed_at, float(np.sum(x[1:n])) / n)

    s_p, s_m, s_tr = smooth(pdm), smooth(mdm), smooth(tr)
    with np.errstate(invalid="ignore", divide="ignore"):
        pdi = np.where(s_tr > 0, 100.0 * s_p / s_tr, NAN)
        mdi = np.where(s_tr > 0, 100.0 * s_m / s_tr, NAN)
        total = pdi + mdi
        dx = np.where(total > 0, 100.0 * np.abs(pdi - mdi) / total, NAN)
    dx[:n] = NAN
    tail = dx[first:].copy()
    tail[0] = float(np.nansum(dx[n:first + 1])) / n
    out[first:] = pd.Series(tail).ewm(alpha=1.0 / n, adjust=False, ignore_na=True).mean().to_numpy()
    return out


#: Named smoothers and sliding windows: output columns, input columns and a function of their arrays.
SMOOTHERS: dict[str, tuple[tuple[str, ...], tuple[str, ...], Callable]] = {
    "ema_10": (("ema_10",), ("close",), lambda c: ema(c, 10)),
    "ema_30": (("ema_30",), ("close",), lambda c: ema(c, 30)),
    "ema_50_masked": (("ema_50",), ("close",), lambda c: ema(c, 50, first=49)),
    "rsi_wilder": (("rsi",), ("close",), rsi_wilder),
    "rsi_ewm": (("rsi",), ("close",), rsi_ewm),
    "macd_seeded": (("macd", "macd_signal"), ("close",), macd_seeded),
    "macd_ewm": (("macd", "macd_signal"), ("close",), macd_ewm),
    "atr_wilder": (("atr",), PRICES, atr_wilder),
    "atr_zero_filled": (("atr",), PRICES, atr_zero_filled),
    "adx": (("adx",), PRICES, adx),
    "returns": (("ret", "log_ret"), ("close",), sliding.returns),
    "volatility": (("volatility",), ("close",), sliding.volatility),
    "bollinger": (("bb_upper", "bb_middle", "bb_lower", "bb_width"), ("close",), sliding.bollinger),
    "roc_momentum": (("roc", "mom", "short_mom"), ("close",), sliding.roc_momentum),
    "stochastic_slow": (("stoch_k", "stoch_d"), PRICES, sliding.stochastic_slow),
    "stochastic_fast": (("fast_k", "fast_d"), PRICES, sliding.stochastic_fast),
    "williams_r": (("willr",), PRICES, sliding.williams_r),
    "cci": (("cci",), PRICES, sliding.cci),
    "obv": (("obv",), ("close", "volume"), sliding.obv),
    "volume_sma": (("volume_sma",), ("volume",), lambda v: sliding.mean(v, 20)),
} | {f"sma_{n}": ((f"sma_{n}",), ("close",), partial(sliding.mean, n=n)) for n in SMA_PERIODS}


def smoothed_columns(names: Sequence[str]) -> list[str]:
    cols: list[str] = []
    for name in names:
        cols.extend(SMOOTHERS[name][0])
    if len(set(cols)) != len(cols):
        raise ValueError(f"smoothers {list(names)} write the same column twice")
    return cols


def add_smoothed(
    df: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "ts",
    then: tuple[SeriesFunction, StructType | str] | None = None,
) -> DataFrame:
    """Add the named smoothers and sliding windows to every row in one pass over the series.

    Existing columns pass through unchanged.  Compute window expressions before
    calling this: the pass then reuses the window's shuffle.  ``then`` is a function as
    :func:`map_series` takes it, and its schema: it gets the finished series in the same
    pass, so that wide rows need not leave it.
    """
    new_cols = smoothed_columns(names)
    out_schema = StructType(
        [f for f in df.schema.fields if f.name not in new_cols]
        + [StructField(c, DoubleType(), True) for c in new_cols]
    )
    out_names = [f.name for f in out_schema.fields]
    chosen = [SMOOTHERS[n] for n in names]
    inputs = {c for _, needed, _ in chosen for c in needed}

    def run(rows: pa.Table, bounds: list[tuple[int, int]]) -> pa.Table:
        arrays = {c: rows[c].cast(pa.float64(), safe=False).to_numpy() for c in inputs}
        values = {c: np.empty(len(rows)) for c in new_cols}
        for start, end in bounds:
            for cols, needed, fn in chosen:
                found = fn(*(arrays[c][start:end] for c in needed))
                for c, each in zip(cols, found if isinstance(found, tuple) else (found,)):
                    values[c][start:end] = each
        # NaN arrives in Spark as NULL.
        found = pa.table({c: pa.array(values[c], from_pandas=True) if c in values else rows[c] for c in out_names})
        return then[0](found, bounds) if then else found

    return map_series(df, keys, order, run, then[1] if then else out_schema)
