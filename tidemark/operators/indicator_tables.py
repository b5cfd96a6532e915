"""Indicator tables of the screen, the forecast and the two trading strategies.

Each table takes all its indicators in one grouped pass over the series, so the
whole table costs one shuffle by series after the bars are curated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.operators import indicators as ind
from tidemark.operators.series import SeriesFunction
from tidemark.operators.smoothing import add_smoothed

#: The forecast's 25 model features, in model order.
FORECAST_FEATURES = (
    "ret", "log_ret", "volatility", "rsi", "macd", "macd_signal", "atr", "adx", "cci",
    "roc", "mom", "sma_10", "sma_30", "ema_10", "ema_30", "bb_upper", "bb_middle",
    "bb_lower", "bb_width", "day_of_week", "month", "obv", "stoch_k", "stoch_d", "willr",
)

FORECAST_COLUMNS = (
    "symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "ret", "log_ret",
    "volatility", "rsi", "macd", "macd_signal", "atr", "adx", "cci", "roc", "mom", "obv",
    "stoch_k", "stoch_d", "willr", "sma_10", "sma_30", "ema_10", "ema_30", "bb_upper",
    "bb_middle", "bb_lower", "bb_width", "label_1", "label_5", "label_20", "known_1",
    "known_5", "known_20", "day_of_week", "month",
)

SCREEN_COLUMNS = (
    "symbol", "ts", "close", "sma_5", "sma_20", "sma_50", "sma_200", "rsi", "macd",
    "macd_signal", "atr", "bb_upper", "bb_middle", "bb_lower", "bb_width",
)

REVERSION_COLUMNS = (
    "symbol", "interval", "ts", "close", "sma_20", "ema_50", "rsi", "macd", "macd_signal",
    "fast_k", "fast_d", "bb_upper", "bb_lower", "atr",
)

MOMENTUM_COLUMNS = (
    "symbol", "interval", "ts", "close", "volume", "sma_5", "sma_20", "ema_50", "rsi", "macd",
    "macd_signal", "fast_k", "fast_d", "bb_upper", "bb_lower", "atr", "volume_sma", "short_mom",
)


def screen_indicators(bars: DataFrame, with_returns: bool = False) -> DataFrame:
    """Per-bar SMA 5/20/50/200, seeded RSI, MACD and ATR, and Bollinger bands.

    ``with_returns`` keeps ``interval``, ``ret`` and ``volume`` so that per-symbol
    statistics can be aggregated on the same partitioning without a new shuffle.
    """
    names = ["sma_5", "sma_20", "sma_50", "sma_200", "bollinger", "rsi_wilder", "macd_seeded", "atr_wilder"]
    df = bars.select("symbol", "interval", "ts", "high", "low", "close", "volume")
    df = add_smoothed(df, names + ["returns"] * with_returns)
    extra = ("interval", "ret", "volume") if with_returns else ()
    return df.select(*SCREEN_COLUMNS, *extra)


def forecast_series(bars: DataFrame, function: SeriesFunction, schema: StructType | str) -> DataFrame:
    """``function`` of the forecast's feature rows, series by series, in the pass that works them out.

    ``function`` and ``schema`` are as in :func:`tidemark.operators.series.map_series`.  Incomplete
    rows are dropped first; a series may have no rows left.
    """

    def complete(rows: pa.Table, bounds: list[tuple[int, int]]) -> pa.Table:
        rows = rows.select(FORECAST_COLUMNS)
        full = np.ones(len(rows), bool)
        for column in rows.columns:
            full &= column.is_valid().to_numpy()
        place = np.append(0, np.cumsum(full)).tolist()
        return function(rows.filter(pa.array(full)), [(place[start], place[end]) for start, end in bounds])

    df = bars.select("symbol", "interval", "ts", "open", "high", "low", "close", "adj_close", "volume")
    return add_smoothed(ind.add_calendar(ind.add_direction_labels(df)), [
        "returns", "volatility", "sma_10", "sma_30", "bollinger", "roc_momentum", "stochastic_slow", "williams_r",
        "cci", "obv", "ema_10", "ema_30", "rsi_wilder", "macd_seeded", "atr_wilder", "adx",
    ], then=(complete, schema))


def forecast_features(bars: DataFrame, columns: Sequence[str] = FORECAST_COLUMNS) -> DataFrame:
    """The 25 forecast features and three direction labels per bar, incomplete rows dropped.

    ``columns`` names those that are wanted; a row is complete if it lacks none of them all.
    """
    types = {"symbol": "string", "ts": "timestamp", "volume": "long", "day_of_week": "int", "month": "int"}
    types |= {f"label_{h}": "int" for h in ind.LABEL_HORIZONS} | {f"known_{h}": "boolean" for h in ind.LABEL_HORIZONS}
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in columns)
    return forecast_series(bars, lambda rows, _: rows.select(list(columns)), schema)


def reversion_indicators(bars: DataFrame) -> DataFrame:
    """Per-bar inputs of the mean-reversion rules (trading-library seeding)."""
    df = bars.select("symbol", "interval", "ts", "high", "low", "close")
    df = add_smoothed(df, ["sma_20", "bollinger", "stochastic_fast", "ema_50_masked", "rsi_ewm", "macd_ewm", "atr_zero_filled"])
    return df.select(*REVERSION_COLUMNS)


def momentum_indicators(bars: DataFrame, with_label: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The reversion inputs plus volume, SMA 5, 20-bar volume mean and 4-bar momentum.

    ``with_label`` adds ``label_1`` (next close higher), the momentum model's target;
    columns named in ``keep`` pass through.
    """
    df = bars.select("symbol", "interval", "ts", "high", "low", "close", "volume", *keep)
    if with_label:
        df = ind.add_direction_labels(df, (1,))
    df = add_smoothed(df, [
        "sma_5", "sma_20", "bollinger", "stochastic_fast", "volume_sma", "roc_momentum",
        "ema_50_masked", "rsi_ewm", "macd_ewm", "atr_zero_filled",
    ])
    return df.select(*MOMENTUM_COLUMNS, *(["label_1"] if with_label else []), *keep)
