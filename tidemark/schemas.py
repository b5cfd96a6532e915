"""Declared schemas of every table the jobs read or write.

Inputs are always read with these schemas, never inferred, so a provider that
changes a column type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, T, B, I = StringType(), DoubleType(), LongType(), TimestampType(), BooleanType(), IntegerType()

#: Bars as they land, one row per bar per fetch.
PRICE_BARS = _schema(
    ("symbol", S), ("interval", S), ("ts", T), ("open", D), ("high", D), ("low", D),
    ("close", D), ("adj_close", D), ("volume", L), ("fetched_at", T), ("fetch_id", L),
)

#: Curated bars: one validated, current row per (symbol, interval, ts).
CURATED_BARS = _schema(
    ("symbol", S), ("interval", S), ("ts", T), ("open", D), ("high", D), ("low", D),
    ("close", D), ("adj_close", D), ("volume", L), ("fetched_at", T),
)

COMPANY_FACTS = _schema(("facts_id", L), ("symbol", S), ("fetched_at", T), ("payload", S))

NEWS_FEEDS = _schema(
    ("item_id", L), ("symbol", S), ("fetched_at", T), ("source", S), ("body", S),
)

MARKET_PAGES = _schema(
    ("page_id", L), ("url", S), ("symbol", S), ("fetched_at", T), ("html", S),
)

WATCHLIST_LINES = _schema(("line_id", L), ("list_name", S), ("line", S))

TRADE_LEDGER = _schema(
    ("id", L), ("ticker", S), ("buy_time", T), ("buy_price", D), ("sell_time", T),
    ("sell_price", D), ("profit_loss", D), ("profit_loss_percentage", D),
    ("is_paper_trade", B), ("portfolio", S), ("strategy", S), ("quantity", D),
    ("exit_reason", S),
)

OPEN_POSITIONS = _schema(
    ("position_id", L), ("portfolio", S), ("symbol", S), ("strategy", S), ("quantity", D),
    ("entry_price", D), ("entry_time", T), ("highest_price", D), ("trailing_stop", D),
    ("updated_at", T),
)

SENTIMENT_LEXICON = _schema(("token", S), ("kind", S), ("valence", D), ("polarity", D))

SECTOR_PROFILES = _schema(
    ("sector", S), ("pe_low", D), ("pe_high", D), ("weight_technical", D),
    ("weight_fundamental", D), ("weight_news", D),
)

CONTRACT_SPECS = _schema(
    ("symbol", S), ("name", S), ("contract_size", D), ("tick_size", D), ("margin", D),
)

#: Fundamentals JSON payload: only the keys the screen reads.  Ratios are read
#: as strings first so that numbers, strings and NaN can be told apart.
FACTS_PAYLOAD_KEYS = (
    "sector", "trailingPE", "forwardPE", "pegRatio", "priceToBook", "debtToEquity",
    "currentRatio", "profitMargins", "returnOnEquity", "beta",
)

#: Scored news feed body.
SCORED_FEED_BODY = StructType([
    StructField("feed", ArrayType(StructType([
        StructField("title", S, True),
        StructField("overall_sentiment_score", S, True),
    ])), True),
])

#: Article search body.
ARTICLES_BODY = StructType([
    StructField("articles", ArrayType(StructType([
        StructField("title", S, True),
    ])), True),
])

TABLES = {
    "price_bars": PRICE_BARS,
    "company_facts": COMPANY_FACTS,
    "news_feeds": NEWS_FEEDS,
    "market_pages": MARKET_PAGES,
    "watchlist_lines": WATCHLIST_LINES,
    "trade_ledger": TRADE_LEDGER,
    "open_positions": OPEN_POSITIONS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "sector_profiles": SECTOR_PROFILES,
    "contract_specs": CONTRACT_SPECS,
}
