"""Bar ingest: validate landed fetches and keep one current row per bar.

Landed bars repeat: the same (symbol, interval, ts) arrives in several fetches,
partial bars are later replaced by final ones, and whole fetches land twice.
The curated table keeps, for every key, the valid row of the newest fetch.

Scale notes.  Deduplication is a grouped ``max`` over a struct ordered by
(fetched_at, fetch_id), so Spark combines repeats map-side before the shuffle;
a symbol polled all day (many repeats of the same bars) is reduced where it is
read instead of landing in one reducer.  After deduplication a series holds at
most one row per bar period, so its size is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import use_wide_plan_settings
from tidemark.sources.tables import read_table

BAR_KEY = ("symbol", "interval", "ts")
BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")
CURATED_COLUMNS = BAR_KEY + BAR_VALUES + ("fetched_at",)

#: Default end of the screen and trading look-backs: 2026-01-01 00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

#: Validation rules in the order they are checked; the first that fails names the row.
QUARANTINE_REASONS = (
    "missing_price",
    "non_positive_price",
    "high_below_low",
    "outside_range",
    "negative_volume",
)

#: Trailing periods accepted by :func:`bars_in_period`, as calendar intervals.
PERIODS = {"1d": "1 day", "1mo": "1 month", "1y": "1 year", "2y": "2 years"}


def rejection_reason() -> Column:
    """First validation rule a landed bar breaks, or NULL for a valid bar."""
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    missing = F.lit(False)
    non_positive = F.lit(False)
    for p in prices:
        missing = missing | p.isNull() | F.isnan(p)
        non_positive = non_positive | (p <= 0)
    high, low, open_, close = F.col("high"), F.col("low"), F.col("open"), F.col("close")
    outside = (high < F.greatest(open_, close)) | (low > F.least(open_, close))
    return (
        F.when(missing, F.lit("missing_price"))
        .when(non_positive, F.lit("non_positive_price"))
        .when(high < low, F.lit("high_below_low"))
        .when(outside, F.lit("outside_range"))
        .when(F.col("volume") < 0, F.lit("negative_volume"))
    )


def quarantined_bars(landed: DataFrame) -> DataFrame:
    """Every landed row that fails validation, with the first rule it breaks."""
    return (
        landed.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "symbol", "interval", "ts", "fetched_at", "reason")
    )


def curate_bars(landed: DataFrame) -> DataFrame:
    """One valid, current row per (symbol, interval, ts).

    Among valid rows of a key the newest ``fetched_at`` wins, then the greatest
    ``fetch_id``; exact repeats collapse.  A NaN ``adj_close`` becomes NULL.
    Feeding the same rows again, in any order or split, gives the same table.
    """
    ordered = F.struct(
        "fetched_at", "fetch_id", "open", "high", "low", "close", "adj_close", "volume"
    )
    newest = (
        landed.where(rejection_reason().isNull())
        .groupBy(*BAR_KEY)
        .agg(F.max(ordered).alias("row"))
    )
    adj = F.col("row.adj_close")
    return newest.select(
        *BAR_KEY,
        F.col("row.open").alias("open"),
        F.col("row.high").alias("high"),
        F.col("row.low").alias("low"),
        F.col("row.close").alias("close"),
        F.when(F.isnan(adj), F.lit(None).cast("double")).otherwise(adj).alias("adj_close"),
        F.col("row.volume").alias("volume"),
        F.col("row.fetched_at").alias("fetched_at"),
    )


def curated_bars(spark: SparkSession, root: str) -> DataFrame:
    """Curated bars computed from the landed ``price_bars`` table under ``root``.

    Jobs over bars build wide indicator plans, so the session's wide-plan
    settings are applied here, where every such job starts.
    """
    use_wide_plan_settings(spark)
    return curate_bars(read_table(spark, root, "price_bars"))


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast(
            "timestamp"
        )
    return F.lit(str(value)).cast("timestamp")


def bars_in_range(
    bars: DataFrame,
    end=DEFAULT_AS_OF,
    start=None,
    symbols: list[str] | None = None,
    interval: str = "1d",
) -> DataFrame:
    """Bars of one interval with ``start <= ts < end``; start defaults to 1000 days earlier."""
    end_col = _ts(end)
    start_col = _ts(start) if start is not None else end_col - F.expr("INTERVAL 1000 DAYS")
    out = bars.where(
        (F.col("interval") == interval) & (F.col("ts") >= start_col) & (F.col("ts") < end_col)
    )
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out


def bars_in_period(
    bars: DataFrame, interval: str = "1h", period: str = "1mo", as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Bars of one interval with ``as_of - period < ts <= as_of`` (calendar arithmetic)."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {sorted(PERIODS)}")
    end_col = _ts(as_of)
    start_col = end_col - F.expr(f"INTERVAL {PERIODS[period]}")
    return bars.where(
        (F.col("interval") == interval) & (F.col("ts") > start_col) & (F.col("ts") <= end_col)
    )


def missing_sessions(landed: DataFrame) -> DataFrame:
    """Runs of trading sessions that a symbol lacks between its first and last bar.

    A time is a session if more than half of the symbols trading over it have a valid bar
    there.  ``missing`` counts the run's sessions and ``rejected`` those for which only
    invalid rows landed.  Sessions are numbered, so a gap shows between two bars of a
    symbol as a jump in their numbers; sessions and symbols are never paired up.
    """
    series = Window.partitionBy("symbol", "interval")
    held, ts = F.col("held"), F.col("ts")
    bars = landed.groupBy(*BAR_KEY).agg(F.bool_or(rejection_reason().isNull()).alias("held"))
    bars = bars.withColumns({
        "first": F.min(F.when(held, ts)).over(series), "last": F.max(F.when(held, ts)).over(series),
    }).where(ts.between(F.col("first"), F.col("last")))

    by_time = Window.partitionBy("interval").orderBy("ts")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    times = bars.groupBy("interval", "ts").agg(
        F.count_if(held).alias("bars"), F.count_if(ts == F.col("first")).alias("begun"),
        F.count_if(ts == F.col("last")).alias("ended"),
    )
    trading = F.sum("begun").over(by_time) - F.coalesce(F.sum("ended").over(earlier), F.lit(0))
    times = times.withColumn("session", (2 * F.col("bars") > trading).cast("int"))
    times = times.select("interval", "ts", "session", F.coalesce(F.sum("session").over(earlier), F.lit(0)).alias("n"))

    is_session = F.col("session") == 1
    refused = F.sum((~held & is_session).cast("int")).over(series.orderBy("ts"))
    ends = (ts == F.col("first")) | (ts == F.col("last"))
    known = bars.join(times, ["interval", "ts"]).withColumn("refused", refused).where(held & (is_session | ends))
    in_order = series.orderBy("ts")
    gaps = known.select(
        "symbol", "interval", F.lag(F.col("n") + F.col("session")).over(in_order).alias("from"),
        (F.col("n") - 1).alias("to"), (F.col("refused") - F.lag("refused").over(in_order)).alias("rejected"),
    ).where(F.col("to") >= F.col("from"))
    sessions = times.where(is_session)
    return (
        gaps.join(sessions.select("interval", F.col("n").alias("from"), ts.alias("first_ts")), ["interval", "from"])
        .join(sessions.select("interval", F.col("n").alias("to"), ts.alias("last_ts")), ["interval", "to"])
        .select("symbol", "interval", "first_ts", "last_ts", (F.col("to") - F.col("from") + 1).alias("missing"), "rejected")
    )
