"""Small fixed lookup tables: sector profiles, futures contracts, the lexicon.

These tables have a fixed number of rows (tens), independent of data volume,
so joins to them are broadcast.  :func:`broadcast_if_small` checks the
estimated size of a lookup before broadcasting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sector band and weights used for sectors the profile table does not list.
DEFAULT_PE_LOW = 15.0
DEFAULT_PE_HIGH = 25.0
DEFAULT_WEIGHT = 1.0

#: Largest estimated size (bytes) of a lookup that may be broadcast.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast hint for a lookup whose estimated size is at most ``limit`` bytes.

    The estimate comes from the scanned files, so it bounds the lookup without
    running a job; anything larger is left to the planner's own join choice.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df
