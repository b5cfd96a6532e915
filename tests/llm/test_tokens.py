"""Token counts and packed sequences against the tokenizers themselves.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict

from tidemark.llm.packing import pack
from tidemark.llm.token_counts import frequent_words, token_counts

TEXTS = [
    "Plain words, and plain words again.\nA second line.", "two  spaces\n\nand  an empty line ", " led by a space",
    "tab\tand　wide space", "", None, "<|endoftext|> is text <s> too", "it's ▁ marked", "word " * 3000, "ñandú\n \nÉté",
    "x  y\tz", "a\tb\tc\n\n\nd",
]


def _docs(spark):
    rows = [(i, t, None if i % 3 else "a") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def test_counts_are_the_models(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = {r.id: r.n_tokens for r in token_counts(_docs(spark), path).collect()}
    assert found == {i: len(model.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_counts_do_not_depend_on_the_sample(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _docs(spark)
    whole = sorted(token_counts(docs, path).collect())
    monkeypatch.setattr("tidemark.llm.token_counts.frequent_words", lambda *_: ["Plain", "\nA"])
    assert sorted(token_counts(docs, path).collect()) == whole
    assert token_counts(docs.limit(0), path).count() == 0


def test_frequent_words_are_those_of_most_texts(spark):
    texts = ["the cat\nsat", "the dog", "the cat", None, "", "x" * 40 + " the"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert frequent_words(docs, limit=2) == ["the", "cat"]
    assert set(frequent_words(docs)) == {"the", "cat", "\nsat", "dog"}


def test_pieces_put_documents_together_again(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in pack(_docs(spark), path).collect():
        pieces[r.id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids, at = [*whole.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            own = ids[at : at + r.length]
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(struct.pack(f"<{len(own)}I", *own)))
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 1024
