"""Technical indicators that are plain window expressions.

Every frame counts rows of one series, ``(symbol, interval)`` ordered by
``ts``; gaps in time are ignored.  ``i`` is the 0-based bar number in the
series, and an indicator is NULL while its frame is not yet full.  All
expressions in one ``select`` share a window specification, so Catalyst plans
one exchange and one sort per series for a whole indicator table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SERIES_KEYS = ("symbol", "interval")

SMA_PERIODS = (5, 10, 20, 30, 50, 200)
LABEL_HORIZONS = (1, 5, 20)


def series_window(keys: Sequence[str] = SERIES_KEYS, order: str = "ts") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(n: int, keys: Sequence[str] = SERIES_KEYS, order: str = "ts") -> WindowSpec:
    """Frame of the current bar and the ``n - 1`` bars before it."""
    return series_window(keys, order).rowsBetween(1 - n, 0)


def cumulative(keys: Sequence[str] = SERIES_KEYS, order: str = "ts") -> WindowSpec:
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def bar_number(keys: Sequence[str] = SERIES_KEYS) -> Column:
    """0-based position of the bar in its series."""
    return F.row_number().over(series_window(keys)) - 1


def from_bar(i: Column, first: int, value: Column) -> Column:
    """``value`` from bar ``first`` on, NULL before."""
    return F.when(i >= first, value)


def with_bar_number(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return df.withColumn("i", bar_number(keys))


def add_returns(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``ret = c / prev c - 1`` and ``log_ret = ln(c / prev c)``, NULL on the first bar."""
    prev = F.lag("close").over(series_window(keys))
    ratio = F.try_divide(F.col("close"), prev)
    return df.withColumn("ret", ratio - 1).withColumn("log_ret", F.log(ratio))


def add_rolling_volatility(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 20) -> DataFrame:
    """Sample deviation of the last ``n`` returns, from bar ``n`` (needs ``ret`` and ``i``)."""
    sd = F.stddev_samp("ret").over(trailing(n, keys))
    return df.withColumn("volatility", from_bar(F.col("i"), n, sd))


def add_sma(
    df: DataFrame, periods: Sequence[int] = SMA_PERIODS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """``sma_n`` = mean close of the last ``n`` bars, from bar ``n - 1`` (needs ``i``)."""
    return df.withColumns({
        f"sma_{n}": from_bar(F.col("i"), n - 1, F.avg("close").over(trailing(n, keys)))
        for n in periods
    })


def add_bollinger(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 20, k: float = 2.0) -> DataFrame:
    """Middle band and ``k`` population deviations over ``n`` closes, from bar ``n - 1``."""
    w = trailing(n, keys)
    i = F.col("i")
    mid = F.avg("close").over(w)
    sd = F.stddev_pop("close").over(w)
    upper, lower = mid + F.lit(k) * sd, mid - F.lit(k) * sd
    return df.withColumns({
        "bb_upper": from_bar(i, n - 1, upper),
        "bb_middle": from_bar(i, n - 1, mid),
        "bb_lower": from_bar(i, n - 1, lower),
        "bb_width": from_bar(i, n - 1, F.try_divide(upper - lower, mid)),
    })


def add_roc_momentum(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """10-bar rate of change and momentum, and the 4-bar ``short_mom`` percentage."""
    w = series_window(keys)
    c = F.col("close")
    lag10, lag4 = F.lag("close", 10).over(w), F.lag("close", 4).over(w)
    return df.withColumns({
        "roc": (F.try_divide(c, lag10) - 1) * 100,
        "mom": c - lag10,
        "short_mom": (F.try_divide(c, lag4) - 1) * 100,
    })


def _range_position(n: int, keys: Sequence[str], flat: Column | None) -> Column:
    """``100 * (c - min low) / (max high - min low)`` over ``n`` bars; ``flat`` on a zero range."""
    w = trailing(n, keys)
    lo, hi = F.min("low").over(w), F.max("high").over(w)
    value = F.lit(100.0) * (F.col("close") - lo) / (hi - lo)
    return F.when(hi == lo, flat).otherwise(value)


def add_stochastic_slow(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Raw 5-bar stochastic (0 on a flat range), K = 3-bar mean, D = 3-bar mean of K; from bar 8."""
    w3 = trailing(3, keys)
    raw = df.withColumn("_raw", _range_position(5, keys, F.lit(0.0)))
    k = raw.withColumn("_k", F.avg("_raw").over(w3))
    return k.withColumns({
        "stoch_k": from_bar(F.col("i"), 8, F.col("_k")),
        "stoch_d": from_bar(F.col("i"), 8, F.avg("_k").over(w3)),
    }).drop("_raw", "_k")


def add_stochastic_fast(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """14-bar %K (NULL on a flat range) and D = its 3-bar mean, NULL if any of the three is."""
    w3 = trailing(3, keys)
    k = df.withColumn(
        "fast_k", from_bar(F.col("i"), 13, _range_position(14, keys, F.lit(None).cast("double")))
    )
    full = F.count("fast_k").over(w3) == 3
    return k.withColumn("fast_d", F.when(full, F.avg("fast_k").over(w3)))


def add_williams_r(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 14) -> DataFrame:
    """``-100 * (max h - c) / (max h - min l)`` over ``n`` bars; 0 on a flat range."""
    w = trailing(n, keys)
    lo, hi = F.min("low").over(w), F.max("high").over(w)
    value = F.when(hi == lo, F.lit(0.0)).otherwise(F.lit(-100.0) * (hi - F.col("close")) / (hi - lo))
    return df.withColumn("willr", from_bar(F.col("i"), n - 1, value))


def add_cci(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 14) -> DataFrame:
    """Commodity channel index of the typical price over ``n`` bars; 0 when the deviation is 0.

    The mean absolute deviation is taken about the current window's mean, so the
    window's ``n`` typical prices are gathered (a bounded array) and folded.
    """
    w = trailing(n, keys)
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    staged = df.withColumn("_tp", tp).withColumns({
        "_tps": F.collect_list("_tp").over(w),
        "_m": F.avg("_tp").over(w),
    })
    mad = F.aggregate(
        "_tps", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_m"))
    ) / F.size("_tps")
    # A mean of equal prices can be off by rounding, so flat windows are told by their range.
    flat = F.array_max("_tps") == F.array_min("_tps")
    value = F.when(flat, F.lit(0.0)).otherwise((F.col("_tp") - F.col("_m")) / (F.lit(0.015) * mad))
    return staged.withColumn("cci", from_bar(F.col("i"), n - 1, value)).drop("_tp", "_tps", "_m")


def add_obv(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """On-balance volume: first volume, then a running sum of ``sign(change) * volume``."""
    w = series_window(keys)
    vol = F.coalesce(F.col("volume"), F.lit(0)).cast("double")
    step = F.when(
        F.lag("close").over(w).isNull(), vol
    ).otherwise(F.signum(F.col("close") - F.lag("close").over(w)) * vol)
    return df.withColumn("_obv_step", step).withColumn(
        "obv", F.sum("_obv_step").over(cumulative(keys))
    ).drop("_obv_step")


def add_volume_sma(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 20) -> DataFrame:
    """Mean of the last ``n`` volumes; NULL until ``n`` bars and when any volume is NULL."""
    w = trailing(n, keys)
    full = (F.col("i") >= n - 1) & (F.count("volume").over(w) == n)
    return df.withColumn("volume_sma", F.when(full, F.avg("volume").over(w)))


def add_direction_labels(
    df: DataFrame, horizons: Sequence[int] = LABEL_HORIZONS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """``label_h`` = 1 if the close ``h`` bars ahead is higher, else 0; ``known_h`` if that bar exists."""
    w = series_window(keys)
    cols = {}
    for h in horizons:
        ahead = F.lead("close", h).over(w)
        cols[f"label_{h}"] = F.coalesce((ahead > F.col("close")).cast("int"), F.lit(0))
        cols[f"known_{h}"] = ahead.isNotNull()
    return df.withColumns(cols)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in ``cols`` (all columns by default).

    Written as "the number of NULLs is 0" rather than ``na.drop``: a conjunction
    of one not-null test per column of a wide table multiplies through every
    aliasing projection downstream during constraint inference, which stalls
    the optimizer on feature tables.
    """
    cols = list(cols or df.columns)
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return df.where(nulls == 0)


def add_calendar(df: DataFrame) -> DataFrame:
    """UTC weekday (Monday = 0) and month of the bar."""
    return df.withColumns({
        "day_of_week": F.weekday("ts").cast("int"),
        "month": F.month("ts").cast("int"),
    })
