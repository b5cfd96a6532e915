"""Small made-up inputs for tests."""

from __future__ import annotations

import datetime as dt

from tidemark import schemas

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def landed_bar(symbol, i, close, *, interval="1d", high=None, low=None, open_=None, volume=1000,
               adj_close=None, fetched_at=None, fetch_id=1, step=dt.timedelta(days=1)):
    ts = T0 + i * step
    close = float(close)
    high = None if high is None else float(high)
    low = None if low is None else float(low)
    open_ = None if open_ is None else float(open_)
    return (
        symbol, interval, ts, close if open_ is None else open_,
        (close + 1) if high is None else high, (close - 1) if low is None else low,
        close, close if adj_close is None else adj_close, None if volume is None else int(volume),
        fetched_at or ts + dt.timedelta(days=2), fetch_id,
    )


def landed_bars(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def series_rows(symbol, closes, **kw):
    return [landed_bar(symbol, i, c, **kw) for i, c in enumerate(closes)]
