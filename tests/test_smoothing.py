"""Recursive smoothers against hand-worked values and their warm-up rules."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.operators import smoothing as sm

CLOSE = np.array([10, 11, 10, 12, 13, 12], dtype=float)
HIGH = np.array([12, 12, 11, 13, 14, 13], dtype=float)
LOW = np.array([8, 10, 9, 11, 12, 11], dtype=float)


def test_ema_span_three():
    assert sm.ema(CLOSE, 3) == pytest.approx([10, 10.5, 10.25, 11.125, 12.0625, 12.03125])


def test_rsi_wilder_period_three():
    out = sm.rsi_wilder(CLOSE, 3)
    assert np.isnan(out[:3]).all()
    assert out[3:] == pytest.approx([75.0, 81.818182, 58.064516], rel=1e-6)


def test_rsi_ewm_period_three():
    out = sm.rsi_ewm(CLOSE, 3)
    assert np.isnan(out[:2]).all()
    assert out[2:] == pytest.approx([40.0, 78.571429, 85.542169, 57.489879], rel=1e-6)


def test_atr_variants_period_three():
    w = sm.atr_wilder(HIGH, LOW, CLOSE, 3)
    assert np.isnan(w[:3]).all()
    assert w[3:] == pytest.approx([2.333333, 2.222222, 2.148148], rel=1e-6)
    z = sm.atr_zero_filled(HIGH, LOW, CLOSE, 3)
    assert z == pytest.approx([0, 0, 2.666667, 2.777778, 2.518519, 2.345679], rel=1e-6)


def test_flat_prices():
    flat = np.full(60, 5.0)
    assert sm.rsi_wilder(flat)[14:] == pytest.approx(0.0)
    assert sm.rsi_ewm(flat)[13:] == pytest.approx(100.0)
    assert sm.atr_zero_filled(flat, flat, flat) == pytest.approx(0.0)
    assert np.isnan(sm.adx(flat, flat, flat)[:27]).all() and (sm.adx(flat, flat, flat)[27:] == 0).all()


def test_short_series_zero_filled_atr_is_all_zero():
    c = np.array([1.0, 2.0, 3.0])
    assert sm.atr_zero_filled(c + 1, c - 1, c) == pytest.approx([0.0, 0.0, 0.0])


def test_warmups():
    rng = np.random.default_rng(7)
    c = 100 + np.cumsum(rng.normal(size=80))
    h, lo = c + rng.uniform(0.1, 1, 80), c - rng.uniform(0.1, 1, 80)
    m, s = sm.macd_seeded(c)
    assert np.isnan(m[:33]).all() and not np.isnan(m[33:]).any()
    assert np.isnan(s[:33]).all() and not np.isnan(s[33:]).any()
    m, s = sm.macd_ewm(c)
    assert np.isnan(m[:25]).all() and not np.isnan(m[25:]).any()
    assert np.isnan(s[:33]).all() and not np.isnan(s[33:]).any()
    a = sm.adx(h, lo, c)
    assert np.isnan(a[:27]).all() and not np.isnan(a[27:]).any()
    assert ((a[27:] >= 0) & (a[27:] <= 100)).all()
    e = sm.ema(c, 50, first=49)
    assert np.isnan(e[:49]).all() and not np.isnan(e[49:]).any()


def test_macd_seeded_matches_a_plain_loop():
    rng = np.random.default_rng(3)
    c = 50 + np.cumsum(rng.normal(size=60))
    f = c[14:26].mean()
    s = c[:26].mean()
    lines = [f - s]
    for x in c[26:]:
        f += 2 / 13 * (x - f)
        s += 2 / 27 * (x - s)
        lines.append(f - s)
    sig = np.mean(lines[:9])
    sigs = [sig]
    for x in lines[9:]:
        sig += 0.2 * (x - sig)
        sigs.append(sig)
    m, sg = sm.macd_seeded(c)
    assert m[33:] == pytest.approx(lines[8:], rel=1e-9)
    assert sg[33:] == pytest.approx(sigs, rel=1e-9)


def test_adx_matches_a_plain_loop():
    rng = np.random.default_rng(11)
    c = 20 + np.cumsum(rng.normal(size=70))
    h, lo = c + rng.uniform(0.1, 1, 70), c - rng.uniform(0.1, 1, 70)
    n = 14
    pdm, mdm, tr = [0.0], [0.0], [0.0]
    for i in range(1, 70):
        up, dn = h[i] - h[i - 1], lo[i - 1] - lo[i]
        pdm.append(up if up > dn and up > 0 else 0.0)
        mdm.append(dn if dn > up and dn > 0 else 0.0)
        tr.append(max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])))
    sp, smn, st = sum(pdm[1:n]), sum(mdm[1:n]), sum(tr[1:n])
    dx = {}
    for i in range(n, 70):
        sp, smn, st = sp - sp / n + pdm[i], smn - smn / n + mdm[i], st - st / n + tr[i]
        pdi, mdi = 100 * sp / st, 100 * smn / st
        dx[i] = 100 * abs(pdi - mdi) / (pdi + mdi)
    adx = np.mean([dx[i] for i in range(n, 2 * n)])
    expected = [adx]
    for i in range(2 * n, 70):
        adx = (adx * (n - 1) + dx[i]) / n
        expected.append(adx)
    assert sm.adx(h, lo, c)[2 * n - 1:] == pytest.approx(expected, rel=1e-9)


def test_adx_counts_undefined_bars_as_nothing_in_its_seed():
    # Flat for 20 bars, then rising: 8 of the 14 seed values are defined, and each of them is 100.
    price = np.r_[np.full(20, 10.0), 11.0 + np.arange(20)]
    assert sm.adx(price, price, price)[27] == pytest.approx(800 / 14)
