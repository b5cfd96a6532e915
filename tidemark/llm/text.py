"""Column expressions over text: white space, words and normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to a word.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str | Column) -> Column:
    """The text, empty for null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def squeezed(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space."""
    return F.regexp_replace(text, SPACE_RUN, " ")


def word_count(text: Column) -> Column:
    """Number of words in ``text``, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
