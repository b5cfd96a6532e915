"""Stock screen jobs: fundamentals, sector lookups, scores, risk and the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import indicator_tables as tables
from tidemark.operators import screen as scr
from tidemark.plans import news as news_plans
from tidemark.sources import bars as src
from tidemark.sources import fundamentals as fund_src
from tidemark.sources.lookups import broadcast_if_small
from tidemark.sources.tables import read_table


def fundamentals_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest fundamentals snapshot as typed columns with defaults."""
    return fund_src.current_fundamentals(read_table(spark, root, "company_facts"))


def sector_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's sector P/E band and score weights."""
    return scr.sector_lookup(fundamentals_ingest(spark, root), read_table(spark, root, "sector_profiles"))


def fundamental_scores(spark: SparkSession, root: str) -> DataFrame:
    """Seven fundamental score components per symbol."""
    fund = fundamentals_ingest(spark, root)
    lookup = scr.sector_lookup(fund, read_table(spark, root, "sector_profiles"))
    return scr.fundamental_scores(fund, lookup)


def _two_year_bars(spark, root, as_of) -> DataFrame:
    return src.bars_in_period(src.curated_bars(spark, root), "1d", "2y", as_of)


def technical_scores(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF) -> DataFrame:
    """The screen's technical results and four score components per symbol."""
    bars = _two_year_bars(spark, root, as_of)
    return scr.technical_scores(tables.screen_indicators(bars, with_returns=True))


def risk_assessment(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF) -> DataFrame:
    """Risk points and level per symbol."""
    stats = scr.daily_stats(_two_year_bars(spark, root, as_of))
    return scr.risk_assessment(stats, fundamentals_ingest(spark, root))


def period_return(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF) -> DataFrame:
    """One-month percentage change per symbol."""
    bars = src.bars_in_period(src.curated_bars(spark, root), "1d", "1mo", as_of)
    return scr.period_return(bars)


def sector_performance(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF) -> DataFrame:
    """Unweighted mean one-month return per sector."""
    returns = period_return(spark, root, as_of)
    fund = fundamentals_ingest(spark, root).select("symbol", "sector")
    return (
        returns.join(fund, "symbol")
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("symbols"), F.avg("period_return").alias("avg_return"))
    )


def contract_names(spark: SparkSession, root: str) -> DataFrame:
    """Each traded symbol's display name, the futures contract name where one exists."""
    symbols = src.curated_bars(spark, root).select("symbol").distinct()
    specs = broadcast_if_small(
        read_table(spark, root, "contract_specs").select("symbol", F.col("name").alias("_name"))
    )
    df = symbols.join(specs, "symbol", "left")
    return df.select(
        "symbol", F.coalesce("_name", "symbol").alias("name"),
        F.col("_name").isNotNull().alias("is_contract"),
    )


def stock_screen_full(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF, analyzers=()) -> DataFrame:
    """The scorecard with the inputs its warnings need.

    ``analyzers`` are custom analysers: callables ``(bars, fundamentals) ->
    DataFrame(symbol, components)`` over the two-year daily bars and the current
    fundamentals; their components join the built-in ones.
    """
    bars = _two_year_bars(spark, root, as_of)
    technical = scr.technical_scores(tables.screen_indicators(bars, with_returns=True))
    fund = fundamentals_ingest(spark, root)
    news = news_plans.news_by_symbol(spark, root)
    extra = [analyze(bars, fund) for analyze in analyzers]
    profiles = read_table(spark, root, "sector_profiles")
    return scr.stock_screen(technical, fund, profiles, news, extra=extra)


SCREEN_COLUMNS = (
    "symbol", "ts", "sector", "current_price", "trend", "components", "overall_score", "risk",
    "risk_level", "confidence", "rating",
)


def stock_screen(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF) -> DataFrame:
    """Full stock screen: one weighted scorecard row per symbol."""
    return stock_screen_full(spark, root, as_of).select(*SCREEN_COLUMNS)


def screen_warnings(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF) -> DataFrame:
    """Ordered warnings attached to each screened stock."""
    return scr.screen_warnings(stock_screen_full(spark, root, as_of))


def screen_report(spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF) -> DataFrame:
    """One summary line per screened stock: price, score, rating, action, trend, risk, confidence, warnings."""
    return scr.screen_report(stock_screen_full(spark, root, as_of))
