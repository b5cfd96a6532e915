"""Token counts of whole texts by a two-tier lookup, without shuffling words.

Most words of a corpus are few words many times.  A small sample of the texts shows
them; their token counts are broadcast as a compact table.  The other words are
encoded once for each worker and kept in its cache.  The sample decides only how
often a word is looked up instead of encoded, never a count.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the broadcast table, and the longest that it holds: at most about 10 MB.
FREQUENT_WORDS = 50_000
LONGEST_WORD = 32
#: Texts that frequent words are taken from, and distinct words of each: at most about 30 MB.
SAMPLED_TEXTS = 1_000
SAMPLED_WORDS = 5_000
#: Distinct words that a worker remembers.
CACHED_WORDS = 200_000

SPACE_MARK = "▁"


def split_words(text: str) -> list[str] | None:
    """Parts of ``text`` whose token counts add up to that of the whole.

    Parts are words that follow one space (or the start), and words led by a line
    break.  None if other runs of spaces make the text one that has to be encoded
    whole.
    """
    parts = text.replace("\n", " \n").split(" ")
    return None if "" in parts or SPACE_MARK in text else parts


class WordTokens(dict):
    """Token count of each part that :func:`split_words` gives."""

    def __init__(self, path: str, known: dict[str, int]):
        import sentencepiece

        super().__init__(known)
        self.known = known
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits = not any("\n" in p or SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)

    def __missing__(self, part: str) -> int:
        if len(self) > CACHED_WORDS + len(self.known):
            self.clear()
            self.update(self.known)
        # The library puts a space before each text: before a line break it is a token of its own.
        n = self[part] = len(self.model.encode(part)) - part.startswith("\n")
        return n

    def count(self, text: str) -> int:
        parts = split_words(text) if self.splits and text else None
        return sum(map(self.__getitem__, parts)) if parts else len(self.model.encode(text))


_workers: dict[tuple[str, int], WordTokens] = {}


def _tokens(name: str, table) -> WordTokens:
    """This worker's counts; they outlive the task when Spark reuses the worker."""
    key = (name, id(table.value))
    if key not in _workers:
        _workers.clear()
        _workers[key] = WordTokens(SparkFiles.get(name), table.value)
    return _workers[key]


def frequent_words(
    docs: DataFrame, text_col: str = "text", limit: int = FREQUENT_WORDS, texts: int = SAMPLED_TEXTS
) -> list[str]:
    """Up to ``limit`` words found in most of ``texts`` texts, taken from the first partitions."""
    parts = F.array_distinct(F.split(F.replace(text_col, F.lit("\n"), F.lit(" \n")), " "))
    short = F.filter(parts, lambda part: F.length(part).between(1, LONGEST_WORD))
    sample = docs.where(F.col(text_col).isNotNull()).select(F.slice(short, 1, SAMPLED_WORDS).alias("words"))
    found = Counter(word for row in sample.take(texts) for word in row.words)
    return [word for word, _ in found.most_common(limit)]


def token_counts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_bytes, n_tokens`` of each row; tokens are what the sentencepiece model gives for the whole text.

    No begin, end or other special token is added, and their names inside a text
    are ordinary text.  Null counts as empty: 0 tokens.  ``model_path`` is a file
    on the machine that starts the job; Spark copies it to the executors.
    """
    spark = docs.sparkSession
    name = os.path.basename(model_path)
    spark.sparkContext.addFile(model_path)
    own = WordTokens(model_path, {})
    table = spark.sparkContext.broadcast({w: own[w] for w in frequent_words(docs, text_col)})
    kind = docs.schema[id_col].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(name, table)
        for batch in batches:
            sizes = [tokens.count(text or "") for text in batch.column(1).to_pylist()]
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            columns = [batch.column(0), n_bytes, pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
