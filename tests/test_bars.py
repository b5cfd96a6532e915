"""Bar validation, deduplication and look-back scans on made-up fetches."""

from __future__ import annotations

import datetime as dt

from builders import T0, landed_bar, landed_bars
from tidemark.sources import bar_snapshots
from tidemark.sources import bars as src


def test_quarantine_reasons_in_rule_order(spark):
    nan = float("nan")
    rows = [
        landed_bar("A", 0, 10.0, open_=None),
        ("A", "1d", T0, None, 11.0, 9.0, 10.0, 10.0, 5, T0, 1),         # missing open
        ("A", "1d", T0, nan, 11.0, 9.0, 10.0, 10.0, 5, T0, 2),          # NaN open
        ("A", "1d", T0, -1.0, 11.0, 9.0, 10.0, 10.0, 5, T0, 3),         # negative open
        ("A", "1d", T0, 10.0, 8.0, 9.0, 10.0, 10.0, 5, T0, 4),          # high below low
        ("A", "1d", T0, 12.0, 11.0, 9.0, 10.0, 10.0, 5, T0, 5),         # open above high
        ("A", "1d", T0, 10.0, 11.0, 9.0, 10.0, 10.0, -5, T0, 6),        # negative volume
        ("A", "1d", T0, 10.0, 11.0, 9.0, 10.0, 10.0, None, T0, 7),      # null volume is fine
    ]
    out = src.quarantined_bars(landed_bars(spark, rows)).orderBy("fetch_id").collect()
    assert [r.reason for r in out] == [
        "missing_price", "missing_price", "non_positive_price", "high_below_low",
        "outside_range", "negative_volume",
    ]


def test_newest_valid_fetch_wins_and_repeats_collapse(spark):
    late = T0 + dt.timedelta(days=10)
    rows = [
        landed_bar("A", 0, 10.0, fetched_at=T0 + dt.timedelta(hours=3), fetch_id=1),  # partial
        landed_bar("A", 0, 12.0, fetched_at=late, fetch_id=2),                          # final
        landed_bar("A", 0, 12.0, fetched_at=late, fetch_id=2),                          # landed twice
        landed_bar("A", 0, 99.0, fetched_at=late + dt.timedelta(days=1), fetch_id=3, high=1.0),  # invalid
        landed_bar("A", 1, 11.0, adj_close=float("nan")),
    ]
    out = src.curate_bars(landed_bars(spark, rows)).orderBy("ts").collect()
    assert [r.close for r in out] == [12.0, 11.0]
    assert out[1].adj_close is None


def test_curation_ignores_order_split_and_older_rows(spark):
    rows = [landed_bar("A", i % 3, 10.0 + i, fetch_id=i, fetched_at=T0 + dt.timedelta(days=5 + i))
            for i in range(9)]
    once = src.curate_bars(landed_bars(spark, rows)).orderBy("ts").collect()
    reversed_twice = src.curate_bars(landed_bars(spark, rows[::-1] + rows)).orderBy("ts").collect()
    assert once == reversed_twice
    snapshot = spark.createDataFrame([], bar_snapshots.SNAPSHOT)
    for part in (rows[:4], rows[4:]):
        snapshot = bar_snapshots.merged(snapshot, landed_bars(spark, part))
    merged = snapshot.select(*once[0].__fields__).orderBy("ts").collect()
    assert merged == once
    older = [landed_bar("A", 0, 1.0, fetch_id=99, fetched_at=T0)]
    assert src.curate_bars(landed_bars(spark, rows + older)).orderBy("ts").collect() == once


def test_period_is_calendar_arithmetic(spark):
    as_of = dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)
    rows = [landed_bar("A", i, 10.0) for i in range(120)]
    bars = src.curate_bars(landed_bars(spark, rows))
    got = src.bars_in_period(bars, "1d", "1mo", as_of).agg({"ts": "min"}).first()[0]
    # One calendar month before 31 March is 28 February (clamped), exclusive.
    assert got.replace(tzinfo=None) == dt.datetime(2025, 3, 1)
