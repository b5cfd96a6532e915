"""Hand-kept watchlists: one ticker per raw line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watchlist_symbols(lines: DataFrame) -> DataFrame:
    """Outer white space removed, upper-cased; blank lines dropped, repeats kept."""
    symbol = F.upper(F.regexp_replace("line", r"^\s+|\s+$", ""))
    return (
        lines.select("line_id", "list_name", symbol.alias("symbol"))
        .where(F.length("symbol") > 0)
    )
