"""Whole series handed to Python many at a time.

A grouped call for each series costs several times the work on its few hundred rows, so
:func:`map_series` sends the series of a partition one after another in common batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PLACE = "_place"

#: A function of the rows of some whole series and the ``(start, end)`` of each series among them.
SeriesFunction = Callable[[pa.Table, list[tuple[int, int]]], pa.Table]


def map_series(
    df: DataFrame, keys: Sequence[str], order: str, function: SeriesFunction, schema: StructType | str
) -> DataFrame:
    """``function`` of the rows of some whole series and the ``(start, end)`` of each series among them.

    A series has the rows with equal ``keys``, in the order of ``order``, nulls last.  One
    series has to fit in memory.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            starts = np.flatnonzero(rows[PLACE].to_numpy() == 1).tolist()
            # The last series may go on in the next batch.
            held = rows.slice(starts[-1])
            if len(starts) > 1:
                done = function(rows.slice(0, starts[-1]), list(zip(starts, starts[1:])))
                yield from done.combine_chunks().to_batches()
        if held is not None:
            yield from function(held, [(0, len(held))]).combine_chunks().to_batches()

    # The window also brings each series together and in order.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last(order)))
    return df.withColumn(PLACE, place).mapInArrow(mapped, schema)
