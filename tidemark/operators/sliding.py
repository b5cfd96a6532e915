"""Sliding-window indicators of one series as arrays, for tables that need many of them.

They give what the window expressions of :mod:`tidemark.operators.indicators` give, and are
NaN while a window is not yet full.  A window of ``n`` bars takes ``n`` additions of whole
arrays, in the order of the bars, whereas a window expression visits every bar of every frame.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

NAN = float("nan")


def _folded(step: Callable, x: np.ndarray, n: int) -> np.ndarray:
    """``step`` folded over the last ``n`` values of each place; NaN before place ``n - 1``."""
    out = np.full(len(x), NAN)
    if size := max(len(x) - n + 1, 0):
        total = x[:size]
        for k in range(1, n):
            total = step(total, x[k : k + size])
        out[n - 1 :] = total
    return out


def mean(x: np.ndarray, n: int) -> np.ndarray:
    return _folded(np.add, x, n) / n


def deviation(x: np.ndarray, n: int, lost: int = 0) -> np.ndarray:
    """Standard deviation over ``n`` values with divisor ``n - lost``; exactly 0 where they are equal."""
    out = np.full(len(x), NAN)
    if size := max(len(x) - n + 1, 0):
        centre, squares = np.zeros(size), np.zeros(size)
        for k in range(n):
            delta = x[k : k + size] - centre
            part = delta / (k + 1)
            centre = centre + part
            squares += delta * (delta - part)
        out[n - 1 :] = np.sqrt(squares / (n - lost))
    return out


def before(x: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` places earlier."""
    return np.concatenate([np.full(min(n, len(x)), NAN), x[: max(len(x) - n, 0)]])


def returns(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ratio = close / before(close, 1)
    return ratio - 1, np.log(ratio)


def volatility(close: np.ndarray, n: int = 20) -> np.ndarray:
    return deviation(returns(close)[0], n, lost=1)


def bollinger(close: np.ndarray, n: int = 20, k: float = 2.0) -> tuple[np.ndarray, ...]:
    """Upper, middle and lower band, and the width of the bands as a share of the middle."""
    middle, sd = mean(close, n), deviation(close, n)
    upper, lower = middle + k * sd, middle - k * sd
    return upper, middle, lower, (upper - lower) / middle


def roc_momentum(close: np.ndarray) -> tuple[np.ndarray, ...]:
    """10-bar rate of change and momentum, and 4-bar rate of change."""
    earlier = before(close, 10)
    return (close / earlier - 1) * 100, close - earlier, (close / before(close, 4) - 1) * 100


def _range(high: np.ndarray, low: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    return _folded(np.maximum, high, n), _folded(np.minimum, low, n)


def _share(part: np.ndarray, top: np.ndarray, bottom: np.ndarray, flat: float) -> np.ndarray:
    """``part / (top - bottom)``; ``flat`` on a range of zero."""
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(top == bottom, flat, part / (top - bottom))


def stochastic_slow(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    top, bottom = _range(high, low, 5)
    k = mean(_share(100.0 * (close - bottom), top, bottom, 0.0), 3)
    d = mean(k, 3)
    return np.where(np.isnan(d), NAN, k), d


def stochastic_fast(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    top, bottom = _range(high, low, 14)
    k = _share(100.0 * (close - bottom), top, bottom, NAN)
    return k, mean(k, 3)


def williams_r(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    top, bottom = _range(high, low, n)
    return _share(-100.0 * (top - close), top, bottom, 0.0)


def cci(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    typical = (high + low + close) / 3
    centre, out = mean(typical, n), np.full(len(typical), NAN)
    if size := max(len(typical) - n + 1, 0):
        off = sum(np.abs(typical[k : k + size] - centre[n - 1 :]) for k in range(n)) / n
        top, bottom = _range(typical, typical, n)
        with np.errstate(invalid="ignore", divide="ignore"):
            value = (typical - centre)[n - 1 :] / (0.015 * off)
        out[n - 1 :] = np.where((top == bottom)[n - 1 :], 0.0, value)
    return out


def obv(close: np.ndarray, volume: np.ndarray) -> np.ndarray:
    """First volume, then a running sum of the volumes signed by the price change; a missing volume counts 0."""
    sign = np.sign(np.diff(close, prepend=close[:1] - 1))
    sign[:1] = 1.0
    return np.cumsum(sign * np.nan_to_num(volume))
