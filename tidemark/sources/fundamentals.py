"""Company fundamentals: parse JSON snapshots into typed ratio columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.schemas import FACTS_PAYLOAD_KEYS

#: Payload key -> output column, in output order.
RATIO_COLUMNS = {
    "trailingPE": "pe_ratio",
    "forwardPE": "forward_pe",
    "pegRatio": "peg_ratio",
    "priceToBook": "price_to_book",
    "debtToEquity": "debt_to_equity",
    "currentRatio": "current_ratio",
    "profitMargins": "profit_margin",
    "returnOnEquity": "return_on_equity",
    "beta": "beta",
}

FUNDAMENTAL_COLUMNS = ("symbol", "sector", *RATIO_COLUMNS.values(), "fetched_at")

_CORRUPT = "_corrupt"

#: Every payload key read as raw text, plus the corrupt-record column that
#: marks payloads that are not a JSON object.
_PAYLOAD_TEXT = StructType(
    [StructField(k, StringType(), True) for k in FACTS_PAYLOAD_KEYS]
    + [StructField(_CORRUPT, StringType(), True)]
)


def parse_json_object(text: Column, schema: StructType) -> tuple[Column, Column]:
    """Parse ``text`` with a schema holding ``_corrupt``; return (struct, is_object)."""
    parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": _CORRUPT})
    is_object = (
        parsed.isNotNull()
        & parsed.getField(_CORRUPT).isNull()
        & text.rlike(r"^\s*\{")
    )
    return parsed, is_object


def finite_json_number(payload: Column, parsed: Column, key: str) -> Column:
    """Value of ``key`` when it is a finite JSON number; NULL for anything else.

    Raw text of a string value loses its quotes, so a quoted value is detected
    on the payload itself and rejected, whatever it spells.
    """
    raw = parsed.getField(key)
    quoted = payload.rlike(r'"' + key + r'"\s*:\s*"')
    value = raw.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(~quoted & finite, value)


def parse_fundamentals(facts: DataFrame) -> DataFrame:
    """Typed ratios of every snapshot whose payload is a JSON object."""
    payload = F.col("payload")
    parsed, is_object = parse_json_object(payload, _PAYLOAD_TEXT)
    staged = facts.withColumn("_p", parsed).where(is_object)
    parsed_col = F.col("_p")
    cols = {
        "sector": F.coalesce(parsed_col.getField("sector"), F.lit("Unknown")),
        **{out: finite_json_number(payload, parsed_col, key) for key, out in RATIO_COLUMNS.items()},
    }
    out = staged.withColumns(cols).withColumn("beta", F.coalesce("beta", F.lit(1.0)))
    return out.select("facts_id", *FUNDAMENTAL_COLUMNS)


def current_fundamentals(facts: DataFrame) -> DataFrame:
    """Each symbol's newest parsed snapshot (greatest fetched_at, then facts_id)."""
    parsed = parse_fundamentals(facts)
    newest = F.max_by(
        F.struct(*FUNDAMENTAL_COLUMNS[1:]), F.struct("fetched_at", "facts_id")
    ).alias("row")
    return parsed.groupBy("symbol").agg(newest).select("symbol", "row.*")
