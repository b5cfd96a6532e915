"""Text-preparation jobs over a folder of tables.

Each job is a function of ``(spark, root)`` that applies one operator to the
whole ``documents`` table and returns one row per document, unless it says
otherwise, with digests by which two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_copies as exact
from tidemark.llm import personal_data as spans
from tidemark.llm import licences, mixing, packing
from tidemark.llm.edit_fingerprints import edit_fingerprints
from tidemark.llm.piece_encoding import piece_decoder, piece_encoder
from tidemark.llm.repeated_passages import remove_repeats
from tidemark.llm.shingle_links import link_documents
from tidemark.llm.text import word_count
from tidemark.llm.token_counts import token_counts
from tidemark.llm.toxicity import toxicity_score


def table(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted.

    Sources weigh 1, 2 and 3 in turn; none is repeated more than three times.
    """
    docs = table(spark, root)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.copies(sized, mixing.rotating_weights(docs))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; one row per piece."""
    pieces = packing.pack(table(spark, root), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumnRenamed("id", "doc_id")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document each text's copies are represented by."""
    docs = table(spark, root)
    return exact.exact_copies(docs, hashes=exact.full_hashes(docs)).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Tokens of each document, and whether they exceed ``limit``."""
    counted = token_counts(table(spark, root), tokenizer_file("piece_bpe_32k.model"))
    return counted.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licences.scan_licences(table(spark, root)).withColumnRenamed("id", "doc_id")


def edit_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited text made from it and the next one."""
    return edit_fingerprints(table(spark, root)).withColumnRenamed("id", "doc_id")


def _held_out() -> Column:
    """A fifth of all documents, whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity(spark: SparkSession, root: str, docs: DataFrame) -> Column:
    """Toxicity of the texts of ``docs``, learnt from the labels that are not held out."""
    return toxicity_score(docs, table(spark, root, "labels").where(~_held_out()).select("doc_id", "toxic"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labelled ones."""
    docs = table(spark, root)
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity(spark, root, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, and how much of each fixed kind."""
    found = spans.personal_spans(table(spark, root))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, spans.PATTERNS),
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of 20 words seen before, and the rest's digest."""
    return remove_repeats(table(spark, root)).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_documents(table(spark, root)).withColumnRenamed("id", "doc_id")


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encode, decode = piece_encoder(spark, model), piece_decoder(spark, model)
    encoded = table(spark, root).select("doc_id", encode("text").alias("ids"))
    return encoded.withColumn("decoded", decode("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
