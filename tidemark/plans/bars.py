"""Bar jobs: curated ingest, quarantine, look-back scans and per-series summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import screen as screen_ops
from tidemark.sources import bar_snapshots
from tidemark.sources import bars as src
from tidemark.sources.tables import read_table
from tidemark.streaming.store import work_dir

CURATED_OUT = ("symbol", "interval", "ts", "open", "high", "low", "close", "adj_close", "volume")


def bars_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One validated, current row per (symbol, interval, ts): the curated bars."""
    return src.curated_bars(spark, root)


def bars_ingest_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What each month's landed fetches added to the curated bars, revised and had rejected.

    Snapshots, rejected rows and figures stay in ``folder``; called again with the same
    folder, the job merges only months that it lacks.
    """
    return bar_snapshots.ingest_monthly(read_table(spark, root, "price_bars"), folder or work_dir(spark, "bars"))


def bars_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar row that fails validation, with the first rule it breaks."""
    return src.quarantined_bars(read_table(spark, root, "price_bars"))


def bars_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of trading sessions that each symbol lacks within its history, to be fetched again."""
    return src.missing_sessions(read_table(spark, root, "price_bars"))


def bars_range(spark: SparkSession, root: str, end=src.DEFAULT_AS_OF, start=None, symbols=None) -> DataFrame:
    """Daily curated bars with ``start <= ts < end`` (default: the 1000 days before ``end``)."""
    bars = src.curated_bars(spark, root)
    return src.bars_in_range(bars, end=end, start=start, symbols=symbols).select(*CURATED_OUT)


def bars_period(
    spark: SparkSession, root: str, interval: str = "1h", period: str = "1mo", as_of=src.DEFAULT_AS_OF
) -> DataFrame:
    """Curated bars of one interval over a trailing calendar period ending at ``as_of``."""
    bars = src.curated_bars(spark, root)
    return src.bars_in_period(bars, interval, period, as_of).select(*CURATED_OUT)


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """The newest curated bar of each (symbol, interval), nulls included."""
    bars = src.curated_bars(spark, root)
    row = F.max_by(F.struct(*CURATED_OUT[2:]), F.col("ts")).alias("row")
    return bars.groupBy("symbol", "interval").agg(row).select("symbol", "interval", "row.*")


def min_history(spark: SparkSession, root: str, min_bars: int = 100) -> DataFrame:
    """(symbol, interval) pairs with at least ``min_bars`` curated bars."""
    bars = src.curated_bars(spark, root)
    return (
        bars.groupBy("symbol", "interval")
        .agg(F.count(F.lit(1)).alias("bars"))
        .where(F.col("bars") >= min_bars)
    )


def daily_stats(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF) -> DataFrame:
    """Annualised volatility of daily returns and mean volume over the two-year look-back."""
    bars = src.bars_in_period(src.curated_bars(spark, root), "1d", "2y", as_of)
    return screen_ops.daily_stats(bars)
