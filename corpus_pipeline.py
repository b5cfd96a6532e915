"""From raw documents to packed training sequences.

Each stage gets what the stage before kept, written as Parquet and read again, so
a lost executor or a new run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jobs, mixing, packing
from tidemark.llm.exact_copies import without_copies
from tidemark.llm.shingle_links import one_of_each_group
from tidemark.llm.storage import settle
from tidemark.llm.text import word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.5."""
    return docs.where(jobs.toxicity(spark, root, docs) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of texts that share most of their shingles."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents left out or repeated so that sources have their share of words."""
    return mixing.mixed(docs, mixing.rotating_weights(docs), word_count(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 1024 tokens; one row per piece of a document."""
    pieces = packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = jobs.table(spark, root)
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
