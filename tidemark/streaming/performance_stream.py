"""Refresh portfolio performance whenever new trades land in the ledger.

The landed ledger is read as a stream.  Spark's state store keeps the trades of each
(portfolio, day of sale); a replayed trade counts once.  A day that received new trades
gives out its summary again, and a portfolio's performance is put together from its
daily summaries, so earlier days are not read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidemark import schemas
from tidemark.operators.performance import TRADING_DAYS
from tidemark.operators.signals import MOMENTUM_BALANCE
from tidemark.streaming import store

PERFORMANCE_SCHEMA = StructType([
    StructField("portfolio", StringType(), True),
    StructField("total_trades", LongType(), True),
    StructField("win_rate", DoubleType(), True),
    StructField("avg_return", DoubleType(), True),
    StructField("sharpe", DoubleType(), True),
    StructField("equity_low_pct", DoubleType(), True),
])

#: Counts and sums that add up over days; ``spread`` is the sum of squared differences from the day's mean.
DAY_SCHEMA = StructType(
    [StructField("portfolio", StringType(), True), StructField("day", LongType(), True)]
    + [StructField(c, LongType(), True) for c in ("trades", "priced", "wins", "returns")]
    + [StructField(c, DoubleType(), True)
       for c in ("return_sum", "spread", "return_min", "return_max", "profit_loss", "low")]
)


class DayOfTrades(StatefulProcessor):
    """The trades of one portfolio sold on one day, and their summary when new ones land."""

    COLUMNS = ("id", "sell_time", "ticker", "profit_loss", "ratio")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.trades = handle.getListState(
            "trades", "id long, sell_time long, ticker string, profit_loss double, ratio double"
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = pd.DataFrame(list(self.trades.get()), columns=self.COLUMNS)
        landed = pd.concat(list(rows))[list(self.COLUMNS)].drop_duplicates("id")
        fresh = landed[~landed["id"].isin(known["id"])]
        if fresh.empty:
            return
        self.trades.appendList([
            (int(i), int(at), ticker, float(pl), float(r)) for i, at, ticker, pl, r in fresh.itertuples(index=False)
        ])
        day = pd.concat([known, fresh]) if len(known) else fresh
        day = day.sort_values(["sell_time", "ticker", "id"], na_position="first")
        pl, r = day["profit_loss"].astype(float), day["ratio"].astype(float)
        summary = (
            *key, len(day), pl.count(), (pl > 0).sum(), r.count(), r.sum(), ((r - r.mean()) ** 2).sum(),
            r.min(), r.max(), pl.sum(), pl.cumsum().min(),
        )
        yield pd.DataFrame([summary], columns=DAY_SCHEMA.fieldNames())

    def close(self) -> None:
        pass


def performance_of_days(days: DataFrame, balance: float = MOMENTUM_BALANCE) -> DataFrame:
    """The figures of :func:`tidemark.operators.performance.performance_stats` from daily summaries."""
    whole = Window.partitionBy("portfolio")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.sum("return_sum").over(whole) / F.nullif(F.sum("returns").over(whole), F.lit(0))
    apart = F.try_divide(F.col("return_sum"), F.col("returns")) - F.col("mean")
    staged = days.withColumn("mean", mean).withColumns({
        "squares": F.col("spread") + F.coalesce(F.col("returns") * apart * apart, F.lit(0.0)),
        "lowest": F.coalesce(F.sum("profit_loss").over(before), F.lit(0.0)) + F.col("low"),
    })
    n = F.sum("returns")
    varied = (n >= 2) & (F.max("return_max") > F.min("return_min"))
    deviation = F.sqrt(F.sum("squares") / F.when(n >= 2, n - 1))
    return staged.groupBy("portfolio").agg(
        F.sum("trades").alias("total_trades"),
        F.try_divide(F.sum("wins"), F.sum("priced")).alias("win_rate"),
        F.first("mean").alias("avg_return"),
        F.when(varied, F.lit(math.sqrt(TRADING_DAYS)) * F.first("mean") / deviation).alias("sharpe"),
        (F.min("lowest") / F.lit(balance) * 100).alias("equity_low_pct"),
    )


@dataclass
class PerformanceStream:
    spark: SparkSession
    folder: str

    @property
    def days_path(self) -> str:
        return f"{self.folder}/days"

    @property
    def performance_path(self) -> str:
        return f"{self.folder}/performance"

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Write the new daily summaries, then the performance of their portfolios."""
        store.write_part(rows, self.days_path, batch_id)
        parts = store.read_parts(self.spark, self.days_path, DAY_SCHEMA).where(F.col("batch") <= batch_id)
        touched = parts.where(F.col("batch") == batch_id).select("portfolio").distinct()
        days = store.newest_rows(parts.join(touched, "portfolio", "left_semi"), "portfolio", "day")
        store.write_part(performance_of_days(days), self.performance_path, batch_id)

    def run(self, source: str, max_files: int | None = None) -> None:
        landed = store.read_stream(self.spark, source, schemas.TRADE_LEDGER, max_files)
        trades = landed.select(
            "portfolio", F.unix_date(F.to_date("sell_time")).cast("long").alias("day"), "id",
            F.unix_micros("sell_time").alias("sell_time"), "ticker", "profit_loss",
            (F.col("profit_loss_percentage") / 100).alias("ratio"),
        )
        days = trades.groupBy("portfolio", "day").transformWithStateInPandas(
            DayOfTrades(), DAY_SCHEMA, "Update", "None"
        )
        store.run_available(days, self.process, f"{self.folder}/_checkpoint")

    def performance(self) -> DataFrame:
        parts = store.read_parts(self.spark, self.performance_path, PERFORMANCE_SCHEMA)
        return store.newest_rows(parts, "portfolio").select(*PERFORMANCE_SCHEMA.fieldNames())
