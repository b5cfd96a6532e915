"""Trade ledger analytics: P/L checks, summaries, performance, loss limit and risk.

All of these read ledger rows (one per trade id).  Running values over a
portfolio's whole history (lowest running P/L, clamped base risk) are computed
per (portfolio, day) and chained over the small per-day summaries, so a
portfolio holding a large share of all trades is still spread over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidemark.operators.signals import MOMENTUM_BALANCE, REVERSION_BALANCE

TRADING_DAYS = 252
DAILY_LOSS_LIMIT = 0.02

#: Adaptive risk: trades looked back on, factor rules and the clamp of base risk.
RISK_LOOKBACK = 20
RISK_START, RISK_FLOOR, RISK_CAP = 0.01, 0.005, 0.02


def trade_pnl(trades: DataFrame) -> DataFrame:
    """Per-share and total P/L recomputed from prices and quantity, checked against the ledger."""
    per_share = F.col("sell_price") - F.col("buy_price")
    total = per_share * F.col("quantity")
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(total))
    return trades.select(
        "id", "ticker", per_share.alias("per_share"),
        (per_share / F.col("buy_price") * 100).alias("pct"), total.alias("total"),
        F.coalesce(F.abs(total - F.col("profit_loss")) <= tol, F.lit(False)).alias("matches"),
    )


def _win_rate(pl: Column) -> Column:
    return F.avg((pl > 0).cast("double"))


def trade_summary(trades: DataFrame, keys=("portfolio", "ticker"), balance: float = REVERSION_BALANCE) -> DataFrame:
    """Final balance (never compounding), profit, count, win rate and worst trade per key."""
    pl = F.col("profit_loss")
    return trades.groupBy(*keys).agg(
        (F.lit(balance) + F.sum(pl)).alias("final_balance"),
        F.sum(pl).alias("total_profit"),
        F.count(F.lit(1)).alias("total_trades"),
        _win_rate(pl).alias("win_rate"),
        F.min(pl).alias("worst_trade"),
    )


def equity_low(trades: DataFrame, order: tuple[str, ...] = ("sell_time", "ticker", "id")) -> DataFrame:
    """Lowest running total of P/L per portfolio, with trades ordered by ``order``.

    Computed in two levels so that no task holds a whole portfolio: running
    sums within each (portfolio, UTC day of the first order column), then a
    running offset over the per-day totals, and the minimum of offset plus the
    day's lowest running sum.
    """
    day = F.to_date(F.col(order[0]))
    in_day = (
        Window.partitionBy("portfolio", "_day").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    days = (
        trades.withColumn("_day", day)
        .withColumn("_run", F.sum("profit_loss").over(in_day))
        .groupBy("portfolio", "_day")
        .agg(F.sum("profit_loss").alias("_total"), F.min("_run").alias("_low"))
    )
    before = Window.partitionBy("portfolio").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0.0)))
    return days.groupBy("portfolio").agg(F.min(F.col("_offset") + F.col("_low")).alias("equity_low"))


def performance_stats(trades: DataFrame, balance: float = MOMENTUM_BALANCE) -> DataFrame:
    """Count, win rate, mean return, per-trade Sharpe ratio and lowest running P/L per portfolio.

    The per-portfolio figures are plain aggregates (combined map-side); the
    lowest running P/L comes from :func:`equity_low`.
    """
    r = F.col("profit_loss_percentage") / 100
    staged = trades.withColumn("_r", r)
    sd = F.stddev_samp("_r")
    sharpe = F.when(
        (F.count("_r") >= 2) & (sd > 0), F.lit(math.sqrt(TRADING_DAYS)) * F.avg("_r") / sd
    )
    stats = staged.groupBy("portfolio").agg(
        F.count(F.lit(1)).alias("total_trades"),
        _win_rate(F.col("profit_loss")).alias("win_rate"),
        F.avg("_r").alias("avg_return"),
        sharpe.alias("sharpe"),
    )
    low = equity_low(trades)
    return stats.join(low, "portfolio", "left").select(
        "portfolio", "total_trades", "win_rate", "avg_return", "sharpe",
        (F.col("equity_low") / F.lit(balance) * 100).alias("equity_low_pct"),
    )


def loss_limit_gate(trades: DataFrame, balance: float = MOMENTUM_BALANCE,
                    limit: float = DAILY_LOSS_LIMIT) -> DataFrame:
    """Flag entries made once the portfolio's realised P/L that UTC day reached ``-limit``.

    Exits and entries of a (portfolio, day) are ordered by time, exits first on
    ties; an entry's ``day_pl`` is the running sum of exit P/L before it.
    """
    exits = trades.select(
        "portfolio", F.to_date("sell_time").alias("_day"), F.col("sell_time").alias("_t"),
        F.lit(0).alias("_kind"), F.col("profit_loss").alias("_pl"),
        F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("timestamp").alias("buy_time"),
    )
    entries = trades.select(
        "portfolio", F.to_date("buy_time").alias("_day"), F.col("buy_time").alias("_t"),
        F.lit(1).alias("_kind"), F.lit(0.0).alias("_pl"), "id", "buy_time",
    )
    w = (
        Window.partitionBy("portfolio", "_day").orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    events = exits.unionByName(entries).withColumn("day_pl", F.sum("_pl").over(w))
    out = events.where(F.col("_kind") == 1)
    return out.select(
        "id", "portfolio", "buy_time", "day_pl",
        (F.col("day_pl") / F.lit(balance) <= -limit).alias("blocked"),
    )


ADAPTIVE_SCHEMA = StructType([
    StructField("id", LongType(), True),
    StructField("portfolio", StringType(), True),
    StructField("seq", LongType(), True),
    StructField("win_rate", DoubleType(), True),
    StructField("avg_return", DoubleType(), True),
    StructField("base_risk", DoubleType(), True),
])


def risk_factor_column(win_rate: Column, avg_return: Column) -> Column:
    """0.9 after a poor run, 1.1 after a strong one, else 1."""
    return (
        F.when((win_rate < 0.4) | (avg_return < -0.5), F.lit(0.9))
        .when((win_rate > 0.6) & (avg_return > 1), F.lit(1.1))
        .otherwise(F.lit(1.0))
    )


def clamped_products(factors: np.ndarray, start: float = RISK_START,
                     floor: float = RISK_FLOOR, cap: float = RISK_CAP) -> np.ndarray:
    """``b[k] = min(max(b[k-1] * f[k], floor), cap)`` from ``b[-1] = start``."""
    out = np.empty(len(factors))
    b = start
    for k, f in enumerate(factors):
        b = min(max(b * f, floor), cap)
        out[k] = b
    return out


def compose_clamped(factors: np.ndarray, floor: float = RISK_FLOOR, cap: float = RISK_CAP):
    """The steps ``x -> clamp(x * f, floor, cap)`` for positive ``f``, as one map
    ``x -> clamp(x * a, lo, hi)``; returns ``(a, lo, hi)``."""
    a, lo, hi = 1.0, -math.inf, math.inf
    for f in factors:
        a, lo, hi = a * f, min(max(lo * f, floor), cap), min(max(hi * f, floor), cap)
    return a, lo, hi


_CHUNK_MAP = "portfolio string, _day date, a double, lo double, hi double"
_CHUNK_START = "portfolio string, _day date, _start double"


def recent_results(trades: DataFrame) -> DataFrame:
    """``seq``, ``win_rate`` and ``avg_return`` over each trade and up to 19 before it in its portfolio.

    Works day by day: each day starts from its number of earlier trades and the last 19
    of them.  These come from the 19 trading days before it, as each has a trade or more,
    so no task orders all trades of a portfolio.
    """
    earlier = RISK_LOOKBACK - 1
    in_day = Window.partitionBy("portfolio", "_day")
    placed = trades.select(
        "id", "portfolio", "profit_loss", "profit_loss_percentage", "sell_time",
        F.to_date("sell_time").alias("_day"),
    ).withColumns({
        "_n": F.row_number().over(in_day.orderBy("sell_time", "id")),
        "_size": F.count(F.lit(1)).over(in_day),
    })
    result = F.struct("_n", "profit_loss", "profit_loss_percentage")
    days = placed.groupBy("portfolio", "_day").agg(
        F.first("_size").alias("_size"),
        F.array_sort(F.collect_list(F.when(F.col("_size") - F.col("_n") < earlier, result))).alias("_last"),
    )
    chain = Window.partitionBy("portfolio").orderBy("_day")
    days = days.select(
        "portfolio", "_day",
        F.coalesce(F.sum("_size").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.reverse(F.flatten(F.collect_list("_last").over(chain.rowsBetween(-earlier, -1)))).alias("_last"),
    )
    carried = days.select("portfolio", "_day", "_before", F.posexplode(F.slice("_last", 1, earlier))).select(
        "portfolio", "_day", (F.col("_before") - F.col("pos")).alias("seq"),
        "col.profit_loss", "col.profit_loss_percentage", F.lit(False).alias("_own"),
    )
    own = placed.join(days.select("portfolio", "_day", "_before"), ["portfolio", "_day"]).select(
        "id", "portfolio", "_day", (F.col("_before") + F.col("_n")).alias("seq"),
        "profit_loss", "profit_loss_percentage", F.lit(True).alias("_own"),
    )
    recent = in_day.orderBy("seq").rowsBetween(-earlier, 0)
    return own.unionByName(carried, allowMissingColumns=True).withColumns({
        "win_rate": _win_rate(F.col("profit_loss")).over(recent),
        "avg_return": F.coalesce(F.avg("profit_loss_percentage").over(recent), F.lit(0.0)),
    }).where("_own").select("id", "portfolio", "_day", "seq", "win_rate", "avg_return")


def adaptive_risk(trades: DataFrame) -> DataFrame:
    """Base risk of each portfolio after every closed trade, from its last twenty trades.

    The base risk is a clamped running product, computed in three bounded passes so that
    no task holds a whole portfolio's trades: each (portfolio, day) folds its factors into
    one clamp-and-multiply map, each portfolio chains its daily maps into the value
    entering every day, and each day then replays its trades from that value.
    """
    staged = recent_results(trades).withColumn("_f", risk_factor_column(F.col("win_rate"), F.col("avg_return")))

    def fold_day(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        a, lo, hi = compose_clamped(pdf["_f"].to_numpy(float))
        return pd.DataFrame([(pdf["portfolio"].iat[0], pdf["_day"].iat[0], a, lo, hi)],
                            columns=["portfolio", "_day", "a", "lo", "hi"])

    def chain_days(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_day")
        starts, x = [], RISK_START
        for a, lo, hi in zip(pdf["a"], pdf["lo"], pdf["hi"]):
            starts.append(x)
            x = min(max(x * a, lo), hi)
        return pd.DataFrame({"portfolio": pdf["portfolio"].to_numpy(), "_day": pdf["_day"].to_numpy(),
                             "_start": starts})

    def replay_day(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        pdf["base_risk"] = clamped_products(pdf["_f"].to_numpy(float), start=float(pdf["_start"].iat[0]))
        return pdf[ADAPTIVE_SCHEMA.fieldNames()]

    per_day = staged.select("portfolio", "_day", "seq", "_f").groupBy("portfolio", "_day").applyInPandas(
        fold_day, schema=_CHUNK_MAP
    )
    starts = per_day.groupBy("portfolio").applyInPandas(chain_days, schema=_CHUNK_START)
    cols = ["id", "portfolio", "seq", "win_rate", "avg_return", "_f", "_day"]
    return (
        staged.select(*cols).join(starts, ["portfolio", "_day"])
        .groupBy("portfolio", "_day").applyInPandas(replay_day, schema=ADAPTIVE_SCHEMA)
    )
