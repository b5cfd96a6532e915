"""Monthly merges of landed bars: figures, restarts, and agreement with curating all rows at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T0, landed_bar, landed_bars
from tidemark.sources import bar_snapshots
from tidemark.sources.bars import curate_bars

FEBRUARY, MARCH = T0 + dt.timedelta(days=31), T0 + dt.timedelta(days=59)


@pytest.fixture(scope="module")
def landed(spark):
    """A bar revised in February, one merely fetched again, one that arrives late, and rows to reject."""
    rows = [
        landed_bar("A", 0, 10, fetched_at=T0, fetch_id=1),
        landed_bar("A", 1, 11, fetched_at=T0, fetch_id=1, adj_close=float("nan")),
        landed_bar("A", 1, 11, fetched_at=T0, fetch_id=1, adj_close=float("nan")),
        landed_bar("A", 2, -1, fetched_at=T0, fetch_id=1),
        landed_bar("A", 0, 12, fetched_at=FEBRUARY, fetch_id=2),
        landed_bar("A", 1, 11, fetched_at=FEBRUARY, fetch_id=3, adj_close=float("nan")),
        landed_bar("A", 0, 13, fetched_at=FEBRUARY, fetch_id=1),
        landed_bar("B", 5, 7, fetched_at=MARCH, fetch_id=4, interval="1h"),
        landed_bar("B", 6, 7, fetched_at=MARCH, fetch_id=4, interval="1h", volume=-1),
    ]
    return landed_bars(spark, rows).repartition(3)


WANTED = [
    ("2025-01-01", "1d", 4, 1, 2, 0, 2), ("2025-02-01", "1d", 3, 0, 0, 1, 2),
    ("2025-03-01", "1d", 0, 0, 0, 0, 2), ("2025-03-01", "1h", 2, 1, 1, 0, 1),
]


def figures(runs):
    return [(str(r.run), *tuple(r)[1:]) for r in runs.orderBy("run", "interval").collect()]


def same_as_curated(spark, folder, landed):
    expected = curate_bars(landed)
    found = bar_snapshots.snapshot(spark, folder).select(*expected.columns)
    return found.count() == expected.count() and found.exceptAll(expected).isEmpty()


def test_runs_add_revise_and_reject(spark, landed, tmp_path):
    folder = str(tmp_path)
    assert figures(bar_snapshots.ingest_monthly(landed, folder)) == WANTED
    assert same_as_curated(spark, folder, landed)
    reasons = spark.read.parquet(f"{folder}/quarantine/*/*").groupBy("reason").count().collect()
    assert {tuple(r) for r in reasons} == {("non_positive_price", 1), ("negative_volume", 1)}
    # Run again, nothing changes.
    assert figures(bar_snapshots.ingest_monthly(landed, folder)) == WANTED


def test_a_stopped_run_leaves_the_last_snapshot_and_is_done_anew(spark, landed, tmp_path, monkeypatch):
    folder = str(tmp_path)
    january = landed.where(F.col("fetched_at") < FEBRUARY)
    bar_snapshots.ingest_monthly(january, folder)

    def stop(_):
        raise RuntimeError("stopped")

    # The snapshot of February is written by then, but not the line that publishes it.
    monkeypatch.setattr(bar_snapshots, "quarantined_bars", stop)
    with pytest.raises(RuntimeError):
        bar_snapshots.ingest_monthly(landed, folder)
    assert same_as_curated(spark, folder, january)
    monkeypatch.undo()
    assert figures(bar_snapshots.ingest_monthly(landed, folder)) == WANTED
    assert same_as_curated(spark, folder, landed)
