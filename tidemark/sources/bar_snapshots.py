"""Curated bars kept current run by run, with one whole snapshot published after each.

A run merges newly landed rows into the last snapshot.  What it writes counts only once
its line stands in the ``runs`` table, which is appended in one file at the very end.  A
run that stops midway therefore leaves the last snapshot as it was, and is done anew; a
run that is listed is not done again.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.sources.bars import BAR_KEY, BAR_VALUES, quarantined_bars, rejection_reason
from tidemark.streaming.store import path_exists

SNAPSHOT = (
    "symbol string, ts timestamp, open double, high double, low double, close double, adj_close double, "
    "volume long, fetched_at timestamp, fetch_id long, change string, interval string"
)
RUNS = "run date, interval string, landed long, rejected long, added long, revised long, bars long, snapshot string"


def merged(snapshot: DataFrame, landed: DataFrame) -> DataFrame:
    """The snapshot after ``landed``, with ``change``: ``added``, ``revised`` or null for each bar.

    The valid row with the greatest ``fetched_at``, then ``fetch_id``, wins.  Old and new rows
    of a bar meet in one aggregate, which combines repeats before the shuffle.
    """
    adjusted = F.when(~F.isnan("adj_close"), F.col("adj_close")).alias("adj_close")
    values = [adjusted if c == "adj_close" else F.col(c) for c in BAR_VALUES]
    columns = [*BAR_KEY, "fetched_at", "fetch_id", F.struct(*values).alias("bar")]
    rows = snapshot.select(*columns, F.lit(True).alias("held")).unionByName(
        landed.where(rejection_reason().isNull()).select(*columns, F.lit(False).alias("held"))
    )
    both = rows.groupBy(*BAR_KEY).agg(
        F.max(F.struct("fetched_at", "fetch_id", "bar")).alias("newest"),
        F.max(F.when(F.col("held"), F.col("bar"))).alias("before"),
    )
    change = F.when(F.col("before").isNull(), "added").when(~F.col("newest.bar").eqNullSafe(F.col("before")), "revised")
    return both.select("symbol", "ts", "newest.bar.*", "newest.fetched_at", "newest.fetch_id", change.alias("change"), "interval")


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of all finished runs."""
    path = f"{folder}/runs"
    return spark.read.schema(RUNS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RUNS)


def snapshot(spark: SparkSession, folder: str, before: dt.date | None = None) -> DataFrame:
    """The last published snapshot (:data:`SNAPSHOT`), or the last one before a run; empty if there is none."""
    done = runs(spark, folder)
    last = done.where(F.col("run") < before) if before else done
    found = last.agg(F.max_by("snapshot", "run")).first()[0]
    return spark.read.schema(SNAPSHOT).parquet(found) if found else spark.createDataFrame([], SNAPSHOT)


def ingest_run(landed: DataFrame, run: dt.date, folder: str) -> None:
    """Merge the rows of one run, unless it is done; runs are merged in time order.

    Rejected rows go with their reason to ``folder/quarantine/run=...``, one folder for each try.
    """
    spark = landed.sparkSession
    done = runs(spark, folder)
    if not done.where(F.col("run") == run).isEmpty():
        return
    attempt = f"run={run}/{uuid.uuid4().hex}"
    path = f"{folder}/snapshots/{attempt}"
    merged(snapshot(spark, folder, run), landed).write.partitionBy("interval").parquet(path)
    quarantined_bars(landed).write.parquet(f"{folder}/quarantine/{attempt}")

    arrived = landed.groupBy("interval").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(rejection_reason().isNotNull()).alias("rejected")
    )
    kept = spark.read.schema(SNAPSHOT).parquet(path).groupBy("interval").agg(
        F.count_if(F.col("change") == "added").alias("added"),
        F.count_if(F.col("change") == "revised").alias("revised"),
        F.count(F.lit(1)).alias("bars"),
    )
    known = done.select("interval").unionByName(arrived.select("interval")).distinct()
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("landed", "rejected", "added", "revised", "bars")]
    figures = known.join(arrived, "interval", "left").join(kept, "interval", "left")
    line = figures.select(F.lit(run).alias("run"), "interval", *counts, F.lit(path).alias("snapshot"))
    line.coalesce(1).write.mode("append").parquet(f"{folder}/runs")


def ingest_monthly(landed: DataFrame, folder: str) -> DataFrame:
    """Merge all landed rows by UTC month of their fetch, and return the runs' figures."""
    landed = landed.select(*schemas.PRICE_BARS.fieldNames(), F.trunc("fetched_at", "month").alias("run"))
    for (run,) in landed.select("run").distinct().orderBy("run").collect():
        ingest_run(landed.where(F.col("run") == run).drop("run"), run, folder)
    return runs(landed.sparkSession, folder).drop("snapshot")
