"""Trading jobs: signals, sizing, trade pairing, position exits and ledger analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import alerts as alert_ops
from tidemark.operators import indicator_tables as tables
from tidemark.operators import performance as perf
from tidemark.operators import positions as pos
from tidemark.operators import sentiment as snt
from tidemark.operators import signals as sig
from tidemark.operators.smoothing import add_smoothed
from tidemark.operators.trades import ATR_POLICY, TRAILING_POLICY, pair_trades
from tidemark.plans import news as news_plans
from tidemark.plans import universe as universe_plans
from tidemark.sources import bars as src
from tidemark.sources.ledger import distinct_trades
from tidemark.sources.tables import read_table

KEY = ("symbol", "interval", "ts")


def _bars(spark, root, interval) -> DataFrame:
    return src.curated_bars(spark, root).where(F.col("interval") == interval)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The landed ledger with replayed trades collapsed to one row per id."""
    return distinct_trades(read_table(spark, root, "trade_ledger"))


def ledger_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The trade ledger with one row per distinct trade id."""
    return ledger(spark, root)


def trade_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed P/L of every stored trade and whether the ledger agrees."""
    return perf.trade_pnl(ledger(spark, root))


def trade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Backtest summary per portfolio and ticker."""
    return perf.trade_summary(ledger(spark, root))


def performance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio performance figures over the whole ledger."""
    return perf.performance_stats(ledger(spark, root))


def _momentum_trades(spark, root) -> DataFrame:
    return ledger(spark, root).where(F.col("strategy") == "momentum")


def loss_limit_gate(spark: SparkSession, root: str) -> DataFrame:
    """Momentum entries made after the day's realised loss reached 2% of the balance."""
    return perf.loss_limit_gate(_momentum_trades(spark, root))


def adaptive_risk(spark: SparkSession, root: str) -> DataFrame:
    """Base risk of each portfolio after every closed momentum trade."""
    return perf.adaptive_risk(_momentum_trades(spark, root))


def trade_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Entry and exit chat messages of every ledger trade."""
    return alert_ops.trade_alerts(ledger(spark, root))


def reversion_signals(spark: SparkSession, root: str, interval: str = "1h", min_conditions: int = 7) -> DataFrame:
    """Mean-reversion condition counts and signals per bar."""
    ind = tables.reversion_indicators(_bars(spark, root, interval))
    out = sig.reversion_signals(ind, min_conditions)
    return out.select(*KEY, "buy_count", "sell_count", "buy", "sell")


def surge_flags(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """High short momentum and volume spike flags per bar."""
    ind = tables.momentum_indicators(_bars(spark, root, interval))
    return sig.surge_flags(ind).select(*KEY, "high_momentum", "volume_spike")


def momentum_signal_table(spark: SparkSession, root: str, interval: str = "1d",
                          model_ok: DataFrame | None = None) -> DataFrame:
    """Momentum indicators, surge flags, as-of sentiment, model approval and signals per bar."""
    bars = snt.sentiment_asof(
        _bars(spark, root, interval), news_plans.article_sentiment(spark, root), interval=interval
    )
    with_sent = sig.surge_flags(tables.momentum_indicators(bars, keep=("item_id", "sentiment")))
    if model_ok is None:
        with_ok = with_sent.withColumn("model_ok", F.lit(True))
    else:
        with_ok = with_sent.join(model_ok.select("symbol", "ts", "model_ok"), ["symbol", "ts"], "left") \
            .withColumn("model_ok", F.coalesce("model_ok", F.lit(True)))
    return sig.momentum_signals(with_ok)


def momentum_signals(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Momentum buy and sell signals per bar (no model: approval)."""
    out = momentum_signal_table(spark, root, interval)
    return out.select(*KEY, "sentiment", "model_ok", "buy", "sell")


def position_sizing(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Risk factor and position sizes per bar."""
    bars = _bars(spark, root, interval).select(*KEY, "high", "low", "close")
    with_atr = add_smoothed(bars, ["atr_zero_filled"])
    out = sig.position_sizing(with_atr)
    return out.select(*KEY, "close", "atr", "risk_factor", "size_uncapped", "size_capped")


ATR_TRADE_COLUMNS = (
    "symbol", "interval", "entry_ts", "entry_price", "quantity", "exit_ts", "exit_price",
    "profit_loss", "exit_reason",
)


def reversion_trades(bars: DataFrame, min_conditions: int = 7) -> DataFrame:
    """Reversion indicators, signals, sizes and paired trades over the given bars."""
    ind = tables.reversion_indicators(bars)
    signals = sig.position_sizing(sig.reversion_signals(ind, min_conditions))
    return pair_trades(signals, ATR_POLICY, "size_uncapped").select(*ATR_TRADE_COLUMNS)


def pair_trades_atr(spark: SparkSession, root: str, interval: str = "1h", min_conditions: int = 7) -> DataFrame:
    """Reversion signals replayed into trades closed by a sell signal or the ATR exits."""
    return reversion_trades(_bars(spark, root, interval), min_conditions)


def pair_trades_trailing(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Momentum signals replayed into trades with trailing stop, take-profit, time exit and cooldown."""
    signals = sig.position_sizing(momentum_signal_table(spark, root, interval))
    return pair_trades(signals, TRAILING_POLICY, "size_capped")


def reversion_backtest(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF, min_conditions: int = 7) -> DataFrame:
    """The hourly mean-reversion job over the trailing year, summarised per symbol."""
    bars = src.bars_in_period(src.curated_bars(spark, root), "1h", "1y", as_of)
    counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 100)
    trades = reversion_trades(bars.join(counts.select("symbol"), "symbol", "left_semi"), min_conditions)
    summary = perf.trade_summary(trades, keys=("symbol",))
    df = counts.select("symbol").join(summary, "symbol", "left")
    return df.select(
        "symbol",
        F.coalesce("final_balance", F.lit(sig.REVERSION_BALANCE)).alias("final_balance"),
        F.coalesce("total_profit", F.lit(0.0)).alias("total_profit"),
        F.coalesce("total_trades", F.lit(0)).cast("long").alias("total_trades"),
        F.coalesce("win_rate", F.lit(0.0)).alias("win_rate"),
        F.coalesce("worst_trade", F.lit(0.0)).alias("worst_trade"),
    )


def _positions(spark, root, strategy) -> DataFrame:
    return pos.current_positions(read_table(spark, root, "open_positions"), strategy)


def trailing_stop_series(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """Trailing stop of each open momentum position after every bar since entry."""
    bars = _bars(spark, root, interval)
    return pos.trailing_stop_series(_positions(spark, root, "momentum"), bars)


def _bars_of(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars of the symbols held: few of all, and indicators need no others."""
    return bars.join(positions.select("symbol").distinct(), "symbol", "left_semi")


def atr_exit(spark: SparkSession, root: str, interval: str = "1h") -> DataFrame:
    """First exit bar of each open reversion position."""
    held = _positions(spark, root, "reversion")
    return pos.atr_exit(held, tables.reversion_indicators(_bars_of(held, _bars(spark, root, interval))))


def trailing_exit(spark: SparkSession, root: str, interval: str = "1d") -> DataFrame:
    """First exit bar of each open momentum position."""
    held = _positions(spark, root, "momentum")
    return pos.trailing_exit(held, tables.momentum_indicators(_bars_of(held, _bars(spark, root, interval))))


def route_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Whether each portfolio tests a symbol for exit (held) or for entry."""
    universe = universe_plans.symbol_universe(spark, root)
    return pos.route_by_position(read_table(spark, root, "open_positions"), universe)


def cooldown_filter(spark: SparkSession, root: str, interval: str = "1h") -> DataFrame:
    """Whether a portfolio may re-enter a symbol at each bar."""
    return pos.cooldown_filter(_bars(spark, root, interval), _momentum_trades(spark, root))
