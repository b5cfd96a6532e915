"""Per-bar indicator jobs over the curated bars of one interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import indicator_tables as tables
from tidemark.operators import indicators as ind
from tidemark.operators.smoothing import add_smoothed
from tidemark.sources import bars as src

KEY = ("symbol", "interval", "ts")


def series(spark: SparkSession, root: str, interval: str) -> DataFrame:
    """Curated bars of one interval, numbered within each series."""
    bars = src.curated_bars(spark, root).where(F.col("interval") == interval)
    return ind.with_bar_number(bars)


def _smoothed(spark, root, interval, names, cols) -> DataFrame:
    bars = src.curated_bars(spark, root).where(F.col("interval") == interval)
    return add_smoothed(bars.select(*KEY, "high", "low", "close"), names).select(*KEY, *cols)


def returns(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Simple and log return of each bar against the previous bar of its series."""
    return ind.add_returns(series(spark, root, interval)).select(*KEY, "ret", "log_ret")


def rolling_volatility(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Twenty-bar sample deviation of returns, not annualised."""
    df = ind.add_rolling_volatility(ind.add_returns(series(spark, root, interval)))
    return df.select(*KEY, "volatility")


def moving_averages(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Simple moving averages of close over 5, 10, 20, 30, 50 and 200 bars."""
    df = ind.add_sma(series(spark, root, interval))
    return df.select(*KEY, *[f"sma_{n}" for n in ind.SMA_PERIODS])


def bollinger_bands(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Twenty-bar Bollinger bands (two population deviations) and band width."""
    df = ind.add_bollinger(series(spark, root, interval))
    return df.select(*KEY, "bb_upper", "bb_middle", "bb_lower", "bb_width")


def roc_momentum(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Ten-bar rate of change and momentum, and four-bar short momentum."""
    df = ind.add_roc_momentum(series(spark, root, interval))
    return df.select(*KEY, "roc", "mom", "short_mom")


def stochastic_slow(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Slow stochastic K and D over five bars with two three-bar smoothings."""
    df = ind.add_stochastic_slow(series(spark, root, interval))
    return df.select(*KEY, "stoch_k", "stoch_d")


def stochastic_fast(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Fourteen-bar fast stochastic K and its three-bar mean D."""
    df = ind.add_stochastic_fast(series(spark, root, interval))
    return df.select(*KEY, "fast_k", "fast_d")


def williams_r(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Fourteen-bar Williams %R."""
    return ind.add_williams_r(series(spark, root, interval)).select(*KEY, "willr")


def cci(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Fourteen-bar commodity channel index."""
    return ind.add_cci(series(spark, root, interval)).select(*KEY, "cci")


def obv(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """On-balance volume, a running signed volume total per series."""
    return ind.add_obv(series(spark, root, interval)).select(*KEY, "obv")


def volume_sma(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Twenty-bar mean volume including the current bar."""
    return ind.add_volume_sma(series(spark, root, interval)).select(*KEY, "volume_sma")


def direction_labels(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Whether the close 1, 5 and 20 bars ahead is higher, and whether that bar exists."""
    df = ind.add_direction_labels(series(spark, root, interval))
    cols = [f"label_{h}" for h in ind.LABEL_HORIZONS] + [f"known_{h}" for h in ind.LABEL_HORIZONS]
    return df.select(*KEY, *cols)


def calendar_features(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """UTC day of week (Monday = 0) and month of each bar."""
    bars = src.curated_bars(spark, root).where(F.col("interval") == interval)
    return ind.add_calendar(bars).select(*KEY, "day_of_week", "month")


def ema_series(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """EMAs of close: spans 10 and 30 from the first bar, span 50 masked in warm-up."""
    return _smoothed(spark, root, interval, ["ema_10", "ema_30", "ema_50_masked"],
                     ["ema_10", "ema_30", "ema_50"])


def rsi_wilder(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Fourteen-bar RSI, Wilder-smoothed from the mean of the first fourteen changes."""
    return _smoothed(spark, root, interval, ["rsi_wilder"], ["rsi"])


def rsi_ewm(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Fourteen-bar RSI, Wilder-smoothed from zero on the first bar."""
    return _smoothed(spark, root, interval, ["rsi_ewm"], ["rsi"])


def macd_seeded(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """MACD 12/26/9 with averages seeded by simple means."""
    return _smoothed(spark, root, interval, ["macd_seeded"], ["macd", "macd_signal"])


def macd_ewm(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """MACD 12/26/9 with averages started from the first close."""
    return _smoothed(spark, root, interval, ["macd_ewm"], ["macd", "macd_signal"])


def atr_wilder(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Fourteen-bar ATR seeded with the mean of true ranges 1 to 14."""
    return _smoothed(spark, root, interval, ["atr_wilder"], ["atr"])


def atr_zero_filled(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Fourteen-bar ATR counting the first bar's range, zero during warm-up."""
    return _smoothed(spark, root, interval, ["atr_zero_filled"], ["atr"])


def adx(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Fourteen-bar average directional index."""
    return _smoothed(spark, root, interval, ["adx"], ["adx"])


def screen_indicators(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF) -> DataFrame:
    """Per-bar indicators of the stock screen over the two-year daily look-back."""
    bars = src.bars_in_period(src.curated_bars(spark, root), "1d", "2y", as_of)
    return tables.screen_indicators(bars)


def forecast_bars(spark: SparkSession, root: str, end=src.DEFAULT_AS_OF) -> DataFrame:
    """The daily bars that the forecast's features are worked out from: 1000 days before ``end``."""
    return src.bars_in_range(src.curated_bars(spark, root), end=end)


def forecast_features(spark: SparkSession, root: str, end=src.DEFAULT_AS_OF) -> DataFrame:
    """The forecast's feature table over the 1000 daily bars' days before ``end``."""
    return tables.forecast_features(forecast_bars(spark, root, end))


def reversion_indicators(spark: SparkSession, root: str, interval: str = "1h") -> DataFrame:
    """Per-bar indicators of the hourly mean-reversion strategy."""
    bars = src.curated_bars(spark, root).where(F.col("interval") == interval)
    return tables.reversion_indicators(bars)


def momentum_indicators(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Per-bar indicators of the daily momentum strategy."""
    bars = src.curated_bars(spark, root).where(F.col("interval") == interval)
    return tables.momentum_indicators(bars)
