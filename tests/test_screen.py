"""The scorecard on a hand-worked case and the warning texts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_custom_analyzer_components_join_the_score(spark, tiny_root):
    from tidemark.plans import screen as plans

    def flat_five(bars, fund):
        names = bars.select("symbol").distinct()
        return names.select(
            "symbol",
            F.array(F.struct(F.lit("custom").alias("name"), F.lit(5.0).alias("score"))).alias("components"),
        )

    base = {r.symbol: r for r in plans.stock_screen_full(spark, tiny_root).collect()}
    extended = {r.symbol: r for r in plans.stock_screen_full(spark, tiny_root, analyzers=[flat_five]).collect()}
    for sym, row in extended.items():
        assert row.components[-1].name == "custom"
        assert len(row.components) == len(base[sym].components) + 1


def test_report_line_shape(spark, tiny_root):
    from tidemark.plans import screen as plans

    rows = plans.screen_report(spark, tiny_root).collect()
    assert rows
    for r in rows:
        head = r.summary.split(" | ")
        assert head[0] == r.symbol.upper() and head[1].startswith("Price: $")
        assert head[2].endswith("/100") and head[7].endswith("/10")
