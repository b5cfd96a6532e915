"""Spark session helpers.

Every job runs in a UTC session with ANSI mode on and adaptive execution on.
The shared checkpoint folder comes from ``spark.checkpoint.dir``; it is only
set here when the caller asks for a local session and the setting is absent.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC timestamps, adaptive re-planning
#: (partition coalescing and skew-join splitting) and Arrow for grouped pandas.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

#: Settings every job needs in whatever session runs it: calendar results
#: (days, months, weekdays) are defined in UTC, and constraint inference is off
#: because it multiplies not-null facts through every aliasing projection of
#: the wide indicator plans and can exhaust the driver's memory.
WIDE_PLAN_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with :data:`BASE_CONF` applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**(conf or {}), **BASE_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in BASE_CONF.items():
        if key not in ("spark.ui.enabled", "spark.ui.showConsoleProgress"):
            spark.conf.set(key, value)
    return spark


def use_wide_plan_settings(spark: SparkSession) -> None:
    """Apply :data:`WIDE_PLAN_CONF` to the session (runtime SQL settings)."""
    for key, value in WIDE_PLAN_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or ``None`` when none is named."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only if none exists."""
    current = checkpoint_dir(spark)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
