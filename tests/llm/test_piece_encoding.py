"""SentencePiece ids and decoded texts against the library itself.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import jobs, piece_encoding
from tidemark.llm.piece_encoding import piece_decoder, piece_encoder


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def texts() -> list[str | None]:
    """Random mixes of letters, marks, rare characters and white space, empty texts and long ones."""
    chance = random.Random(2)
    parts = [*"abteh1.,!²", "the", "ing", " ", "  ", "\n", "\t", "é", "▁", "한", "😀", "\0", "�", "<s>", "<0x0A>", "　", "ﬁ"]
    mixed = ["".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(1500)]
    letters = "".join(chance.choices("abcdefghijklmnop", k=20_000))
    return [*mixed, "", None, " ", "\n", " " * 99, "a" * 333, letters, "many words " * 5000]


def test_ids_and_texts_are_the_librarys(spark, path, model):
    rows = spark.createDataFrame(list(enumerate(texts())), "n int, text string").repartition(3)
    encode, decode = piece_encoder(spark, path), piece_decoder(spark, path)
    found = rows.withColumn("ids", encode("text")).withColumn("decoded", decode("ids")).collect()
    assert len(found) == len(texts())
    for r in found:
        assert r.ids == model.encode(r.text or ""), r.text
        assert r.decoded == model.decode(r.ids), r.text


def test_ids_do_not_depend_on_what_a_task_remembers(spark, path, model, monkeypatch):
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 3)
    encoder = piece_encoding.PieceEncoder(piece_encoding.Vocabulary.load(path))
    for text in filter(None, texts()[:300]):
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in model.encode(text))


def test_decoding_takes_any_ids(spark, path, model):
    chance = random.Random(3)
    lists = [[chance.choice([chance.randrange(3, 259), chance.randrange(3, 32_000)]) for _ in range(9)] for _ in range(400)]
    rows = spark.createDataFrame([(ids,) for ids in [*lists, [], None]], "ids array<int>")
    for r in rows.withColumn("text", piece_decoder(spark, path)("ids")).collect():
        assert r.text == model.decode(r.ids or [])


def test_an_empty_table_stays_empty(spark, path):
    none = spark.createDataFrame([], "text string")
    assert none.select(piece_decoder(spark, path)(piece_encoder(spark, path)("text"))).collect() == []


def test_document_digests(spark, path, model, tiny_root):
    wanted = {}
    for doc in spark.read.parquet(f"{tiny_root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect():
        ids = model.encode(doc.text)
        texts = ",".join(map(str, ids)), model.decode(ids)
        wanted[doc.doc_id] = (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
    found = jobs.encoded_pieces(spark, tiny_root).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == wanted
