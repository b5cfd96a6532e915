"""Exact copies found by progressive refinement.

Documents are grouped by text length, then by a hash of their first characters,
and only those that still share a group have their full text hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settle
from tidemark.llm.text import squeezed, whole_text

#: Characters that the cheap second grouping looks at.
PREFIX_CHARS = 256


def full_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_sha256)`` of each document's normalised text."""
    return docs.select(
        F.col(id_col).alias("id"), F.sha2(squeezed(whole_text(text_col)), 256).alias("text_sha256")
    )


def _shared(df: DataFrame, *keys: str) -> DataFrame:
    """Key values that more than one row has."""
    return df.groupBy(*keys).count().where("count > 1").drop("count")


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hashes: DataFrame | None = None,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after each run of white space becomes one
    space; null counts as empty, and all empty texts are equal.  Of equal texts
    the smallest id stays.  Rows that repeat an id are one document, which stays
    or goes as a whole, though ``group_size`` counts each row; a null id sorts
    after all others.

    ``hashes`` is the result of :func:`full_hashes` when the caller needs every
    digest anyway; otherwise full texts are hashed only for documents that share
    their length and prefix with another, and ``text_sha256`` is null for the rest.  Groups are summed before they are
    shuffled, so a group of any size costs each task one row.
    """
    text = squeezed(whole_text(text_col))
    keys = settle(
        docs.select(
            F.col(id_col).alias("id"),
            F.length(text).alias("length"),
            F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"),
        )
    )
    same_length = keys.join(_shared(keys, "length"), "length", "left_semi")
    suspects = same_length.join(_shared(same_length, "length", "prefix"), ["length", "prefix"], "left_semi")
    suspects = settle(suspects.select("id").distinct())
    if hashes is None:
        named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        read = named.join(suspects, named.id.eqNullSafe(suspects.id), "left_semi")
        hashed = settle(full_hashes(read, "id", "text").distinct())
        known = hashed.withColumnRenamed("id", "hashed_id")
        rows = keys.select("id").join(known, F.col("id").eqNullSafe(F.col("hashed_id")), "left").drop("hashed_id")
    else:
        hashed = hashes.join(suspects, hashes.id.eqNullSafe(suspects.id), "left_semi")
        rows = hashes
    groups = (
        hashed.groupBy("text_sha256")
        .agg(F.min("id").alias("smallest"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    alone = F.col("rows").isNull()
    return rows.join(groups, "text_sha256", "left").select(
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("smallest")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("smallest"))).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, that of the smallest id; columns unchanged.

    Rows are told apart by a stored key, so those without an id, or with the same
    one, stay or go by their own text.
    """
    keyed = settle(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")))
    own_id = F.col("doc")[id_col]
    order = F.struct(own_id.isNull().alias("last"), own_id.alias("id"), "key")
    texts = keyed.select(order.alias("id"), F.col("doc")[text_col].alias("text"))
    # Hashing every text where it is read costs less disk than shuffling texts to find the suspects among them.
    found = exact_copies(texts, "id", "text", settle(full_hashes(texts, "id", "text")))
    gone = settle(found.where("not kept").select("id.key"))
    return keyed.join(gone, "key", "left_anti").select("doc.*")
