"""Read the landed tables of one storage folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.session import use_wide_plan_settings


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    Every job reads through here, so the session's job settings (UTC calendar,
    see :data:`tidemark.session.WIDE_PLAN_CONF`) are applied here as well.
    """
    use_wide_plan_settings(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Named access to the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
