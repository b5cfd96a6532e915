"""SentencePiece BPE ids of whole texts, found by backtracking, and texts from ids.

A text has one BPE segmentation: the only one in which each two neighbouring
pieces, merged anew from their characters, come out as the same two pieces.  So no
merge order has to be followed over the whole text.  Aho-Corasick gives the longest
piece from each position; the encoder takes it if it suits the piece before, else a
shorter one, and goes back where nothing suits.  A bit per position marks dead ends,
so each is tried once and the time grows with the length of the text alone.

No merge reaches over a line break, or from a word to the space after it.  Texts are
cut there, and each task remembers the ids of the words that it has met.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
#: Words and pairs of pieces that a task remembers, and the longest such word: about 150 MB at most.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64
#: Texts handed back at a time, to bound the memory of a task.
TEXTS_AT_ONCE = 500
#: Cost of a merge that the vocabulary does not have.
NEVER = float("inf")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a model by id, what they weigh in merges, and the id of byte 0.

    ``score`` is None for pieces that no text is encoded to: control and byte pieces.
    """

    pieces: list[str]
    scores: list[float | None]
    unknown: int
    byte_zero: int | None

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Read a model file; its normaliser may mark spaces, but not change anything else."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        if model.normalize(" a\t\n  ﬁ ") != f"{MARK}{MARK}a\t\n{MARK}{MARK}ﬁ{MARK}":
            raise ValueError(f"{model_path} rewrites texts before it encodes them")
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        return cls(
            [model.id_to_piece(i) for i in ids],
            [None if s else model.get_score(i) for i, s in zip(ids, special)],
            model.unk_id(),
            next((i for i in ids if model.is_byte(i)), None),
        )


class PackedIds(dict):
    """32-bit ids of pieces, and of the bytes of characters that are not pieces."""

    def __init__(self, vocabulary: Vocabulary, ids: dict[str, int]):
        super().__init__((p, array("i", [i]).tobytes()) for p, i in ids.items())
        self.vocabulary = vocabulary

    def __missing__(self, character: str) -> bytes:
        zero = self.vocabulary.byte_zero
        ids = [self.vocabulary.unknown] if zero is None else [zero + b for b in character.encode()]
        return array("i", ids).tobytes()


class PieceEncoder(dict):
    """Packed 32-bit ids of the parts of texts, encoded when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.ids = {p: i for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores)) if s is not None}
        self.costs = {p: -vocabulary.scores[i] for p, i in self.ids.items()}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.shorter_pieces: dict[str, str | None] = {}
        self.suits: dict[tuple[str, str], bool] = {}
        self.packed = PackedIds(vocabulary, self.ids)
        self.parts = re.compile(self._parts())

    def _parts(self) -> str:
        """Pattern of the longest parts of a text that no merge crosses."""
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids):
            return r"(?s:.+)"
        pairs = {(a, b) for p in self.ids for a, b in zip(p, p[1:])}
        # Where no piece joins a sign to the letter or digit before it, words end there.
        signs = {b for _, b in pairs if not b.isalnum() and b != MARK}
        while joined := {a for a, b in pairs if b in signs and a != MARK} - signs:
            signs |= joined
        ends = re.escape("".join(sorted(signs)))
        return rf"{MARK}*[^{MARK}\n{ends}]+|{MARK}*[^{MARK}\n]+|{MARK}+|\n"

    def follows(self, last: str, piece: str) -> bool:
        """Whether ``piece`` can stand after ``last`` (empty: at the start).

        Merges both anew from their characters, best score first, then leftmost; no merge
        may join the two, and each has to come out whole.
        """
        parts, costs, edge = list(last + piece), self.costs, len(last)
        pairs = [costs.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < NEVER:
            k = pairs.index(least)
            if k + 1 == edge:
                return False
            edge -= k + 1 < edge
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = costs.get(parts[k - 1] + parts[k], NEVER)
            if k < len(pairs):
                pairs[k] = costs.get(parts[k] + parts[k + 1], NEVER)
        return len(parts) == 1 + bool(last)

    def shorter(self, piece: str) -> str | None:
        """The next shorter piece, or single character, that ``piece`` starts with."""
        starts = (piece[:k] for k in range(len(piece) - 1, 0, -1))
        return next((s for s in starts if s in self.ids or len(s) == 1), None)

    def segment(self, text: str) -> list[str]:
        """The pieces of ``text``; characters that the vocabulary lacks stand alone."""
        longest: list[str | None] = [*text, None]
        for end, (back, piece) in self.matches.iter(text):
            longest[end - back] = piece  # later matches from one start are longer
        if len(self.suits) > REMEMBERED:
            self.suits.clear()
        suits, shorter, size = self.suits, self.shorter_pieces, len(text)
        out, last, at, piece, dead = [], "", 0, longest[0], None
        while at < size:
            while piece is not None:
                fits = suits.get((last, piece))
                if fits is None:
                    fits = suits[last, piece] = self.follows(last, piece)
                if fits:
                    end = at + len(piece)
                    if dead is None or not dead[end >> 3] >> (end & 7) & 1:
                        break
                if piece not in shorter:
                    shorter[piece] = self.shorter(piece)
                piece = shorter[piece]
            else:
                dead = dead or bytearray(size // 8 + 1)
                dead[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= len(piece)
                last = out[-1] if out else ""
                if piece not in shorter:
                    shorter[piece] = self.shorter(piece)
                piece = shorter[piece]
                continue
            out.append(piece)
            last, at, piece = piece, end, longest[end]
        return out

    def __missing__(self, part: str) -> bytes:
        packed = b"".join(map(self.packed.__getitem__, self.segment(part)))
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) > REMEMBERED:
                self.clear()
            self[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        marked = MARK + text.replace(" ", MARK) if text else ""
        return b"".join(map(self.__getitem__, self.parts.findall(marked)))


def piece_encoder(spark: SparkSession, model_path: str) -> Callable[[Column | str], Column]:
    """A function from a text column to its ids, as the sentencepiece library gives them.

    No begin or end ids are added and nothing is sampled.  The text is encoded whole,
    whatever its length; names of control pieces inside it are ordinary text.  Null
    counts as empty and gives no ids.  ``model_path`` is read where the job starts, and
    only the vocabulary goes to the executors.
    """
    shared = spark.sparkContext.broadcast(Vocabulary.load(model_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            slices = []
            for k in range(0, len(batch), TEXTS_AT_ONCE):
                packed = [encoder.encode(t or "") for t in batch.slice(k, TEXTS_AT_ONCE).to_pylist()]
                ends = array("i", [0])
                for ids in packed:
                    ends.append(ends[-1] + len(ids) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
                slices.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))
            yield pa.concat_arrays(slices) if slices else pa.array([], pa.list_(pa.int32()))

    return encode


def _whole_characters(text: bytes) -> str:
    """``text`` as UTF-8, with U+FFFD for each byte that belongs to no character."""
    out = []
    while text:
        try:
            out.append(text.decode())
            break
        except UnicodeDecodeError as bad:
            out.append(text[: bad.start].decode() + "�")
            text = text[bad.start + 1 :]
    return "".join(out)


def piece_decoder(spark: SparkSession, model_path: str) -> Callable[[Column | str], Column]:
    """A function from a column of ids to the text that the library decodes them to.

    The space that encoding puts before each text goes.  A null array gives an empty
    text.  Bytes that form no character become U+FFFD.
    """
    vocabulary = Vocabulary.load(model_path)
    written = []
    for i, (piece, score) in enumerate(zip(vocabulary.pieces, vocabulary.scores)):
        if score is not None:
            written.append(piece.replace(MARK, " ").encode())
        elif vocabulary.byte_zero is not None and 0 <= i - vocabulary.byte_zero < 256:
            written.append(bytes([i - vocabulary.byte_zero]))
        else:
            written.append(" ⁇ ".encode() if i == vocabulary.unknown else b"")
    shared = spark.sparkContext.broadcast(written)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(shared.value, pa.binary())
        for batch in batches:
            slices = []
            for k in range(0, len(batch), TEXTS_AT_ONCE):
                ids = batch.slice(k, TEXTS_AT_ONCE)
                ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(ids), 0))
                ends = pa.concat_arrays([pa.array([0], pa.int32()), ends])
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, table.take(ids.flatten())), b"")
                # A text that starts with a space piece got that space from the encoder.
                texts = pc.if_else(pc.starts_with(texts, b" "), pc.binary_replace_slice(texts, 0, 1, b""), texts)
                try:
                    slices.append(texts.cast(pa.string()))
                except pa.ArrowInvalid:
                    slices.append(pa.array(map(_whole_characters, texts.to_pylist()), pa.string()))
            yield pa.concat_arrays(slices) if slices else pa.array([], pa.string())

    return decode
