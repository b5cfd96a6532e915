"""Toxicity of texts: a learnt lexicon, matched with misspellings, in context.

Labelled documents show which words and word stems mark toxic text.  They form a
trie, and the words of a text run through the Levenshtein automata of all its
terms at once.  Each hit counts by its surroundings: a term in quotation marks or
next to a word of reporting is a quotation rather than abuse.  A logistic model
over a document's hits gives its score.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settle

#: Labelled documents of each class that the lexicon and the model are fitted on, at most.
TRAINING_DOCS = 10_000
#: Terms in the lexicon, at most.
LEXICON_TERMS = 2_000
#: A term has to occur in so many toxic documents, and be so much likelier in them (as a logarithm).
LEAST_DOCS = 3
LEAST_WEIGHT = 2.5
#: Lengths of word stems; longer and shorter words count whole.
STEMS = range(3, 8)
#: Words to either side of a hit that tell a quotation from abuse.
CONTEXT = 4
#: Distinct words that a worker remembers.
CACHED_WORDS = 300_000

REPORTING = frozenset(
    "said says say called calls wrote writes quote quoted term word insult "
    "sagte sagt nannte schrieb dit appelle écrit dijo dice llamó escribió".split()
)
QUOTES = "\"“”„«»"

#: ASCII characters that may stand in a word: letters, digits, the double quote and @.
_PARTED = bytes(b if chr(b).isalnum() or b > 127 or b in b'"@' else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[str]:
    """Lower-case words; quotation marks stay attached."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PARTED).decode().split()


def allowed_edits(term: str) -> int:
    """Misspelt characters that still count as ``term``."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """Levenshtein automata of all terms, run together over a trie.

    A state is the set of trie nodes that a word's beginning reaches, each with
    its fewest edits.  States and their transitions are built when first needed
    and kept, so most words end after a few look-ups.  A term that ends in ``*`` is a
    stem: it has to match exactly, whatever follows.
    """

    def __init__(self, weights: dict[str, float]):
        self.terms = list(weights)
        self.weights = weights
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        self.stem_at: dict[int, int] = {}
        self.reach = [0]
        for i, term in enumerate(self.terms):
            node, stem = 0, term.removesuffix("*")
            edits = allowed_edits(term) if stem == term else 0
            self.reach[0] = max(self.reach[0], edits)
            for c in stem:
                if c not in self.children[node]:
                    self.children.append({})
                    self.reach.append(0)
                    self.children[node][c] = len(self.children) - 1
                node = self.children[node][c]
                self.reach[node] = max(self.reach[node], edits)
            (self.term_at if stem == term else self.stem_at)[node] = i
        # A state as packed numbers, 8 x node + edits: as dictionaries, states would take most of a worker's memory.
        self.numbers: dict[bytes, int] = {}
        self.states: list[bytes] = []
        self.moves: list[dict[str, int]] = []
        self.stems: list[tuple[float, int] | None] = []
        self.ends: list[tuple[float, int] | None] = []
        self.start = self._number({0: 0})
        self.cache: dict[str, tuple | None] = {}

    def _number(self, reached: dict[int, int]) -> int:
        """The state's number, after leaving out characters of terms; -1 if nothing is left."""
        todo = list(reached)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.reach[child] and edits < reached.get(child, 99):
                    reached[child] = edits
                    todo.append(child)
        if not reached:
            return -1
        key = array("q", sorted(8 * node + edits for node, edits in reached.items())).tobytes()
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            stems = ((self._weight(self.stem_at[node]), 0) for node, n in reached.items() if n == 0 and node in self.stem_at)
            ends = ((self.term_at[node], n) for node, n in reached.items() if node in self.term_at)
            fits = ((self._weight(i) / (1 + n), n) for i, n in ends if n <= allowed_edits(self.terms[i]))
            self.stems.append(max(stems, default=None))
            self.ends.append(max(fits, default=None))
        return self.numbers[key]

    def _weight(self, term: int) -> float:
        return self.weights[self.terms[term]]

    def _move(self, state: int, c: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in (divmod(packed, 8) for packed in memoryview(self.states[state]).cast("q")):
            steps = [(node, edits + 1)]
            steps += [(child, edits + (c != d)) for d, child in self.children[node].items()]
            for to, n in steps:
                if n <= self.reach[to] and n < reached.get(to, 99):
                    reached[to] = n
        self.moves[state][c] = number = self._number(reached)
        return number

    def _match(self, word: str) -> tuple[float, int] | None:
        """Weight and edits of the best term; stems count as soon as they are complete."""
        state, best = self.start, None
        for c in word:
            moves = self.moves[state]
            state = moves[c] if c in moves else self._move(state, c)
            if state < 0:
                return best
            if stem := self.stems[state]:
                best = max(best or stem, stem)
        end = self.ends[state]
        return max(best or end, end) if end else best

    def match(self, word: str) -> tuple[float, int] | None:
        if word not in self.cache:
            if len(self.cache) > CACHED_WORDS:
                self.cache.clear()
            if len(self.states) > CACHED_WORDS:
                self.__init__(self.weights)
            self.cache[word] = self._match(word.strip(QUOTES))
        return self.cache[word]

    def features(self, text: str | None) -> list[float]:
        """What the hits of a text amount to; all zero without any."""
        words = words_of(text)
        cache, match = self.cache, self.match
        hits = [(i, m) for i, w in enumerate(words) if (m := cache[w] if w in cache else match(w))]
        abuse = quoted = misspelt = strongest = 0.0
        for i, (weight, edits) in hits:
            near = words[max(0, i - CONTEXT) : i + CONTEXT + 1]
            opened = any(w[0] in QUOTES for w in words[max(0, i - CONTEXT) : i + 1])
            closed = any(w[-1] in QUOTES for w in words[i : i + CONTEXT + 1])
            if (opened and closed) or not REPORTING.isdisjoint(near):
                quoted += weight
            else:
                abuse += weight
                strongest = max(strongest, weight)
            misspelt += edits > 0
        rate = abuse / math.sqrt(len(words) + 10)
        return [strongest, math.log1p(abuse), rate, math.log1p(quoted), math.log1p(misspelt)]


def _terms(text: str | None) -> set[str]:
    """Words of a text, and their stems marked with ``*``."""
    words = {w.strip(QUOTES) for w in words_of(text)}
    stems = {w[:n] + "*" for w in words for n in STEMS if len(w) > n}
    return stems.union(w for w in words if 2 < len(w) <= 24)


def count_terms(training: DataFrame) -> DataFrame:
    """How many documents of each half and class hold each term; the empty term counts all.

    ``training`` has ``text``, ``toxic`` and ``half``.
    """
    names = ["clean0", "toxic0", "clean1", "toxic1"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list[Counter[str]] = [Counter() for _ in names]
        for batch in batches:
            for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[2 * half + toxic].update(_terms(text))
                counts[2 * half + toxic][""] += 1
        every = list(set().union(*counts))
        numbers = [pa.array([c[t] for t in every], pa.int64()) for c in counts]
        yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *numbers], ["term", *names])

    found = training.select("text", "toxic", "half").mapInArrow(
        counted, "term string, " + ", ".join(f"{n} long" for n in names)
    )
    sums = found.groupBy("term").agg(*(F.sum(n).alias(n) for n in names))
    return settle(sums.where(F.col("toxic0") + F.col("toxic1") >= LEAST_DOCS))


def learn_terms(counts: DataFrame, halves: tuple[int, ...] = (0, 1), limit: int = LEXICON_TERMS) -> dict[str, float]:
    """Terms that mark toxic documents, with the logarithm of how much likelier they make them.

    Only the ``halves`` of the training documents are looked at.  A stem stands for
    the longer stems that say no more than it.  Whole words stay beside their stems,
    as only they match with misspellings.
    """
    sums = counts.select(
        "term", *(sum((F.col(f"{c}{h}") for h in halves), F.lit(0)).alias(c) for c in ("clean", "toxic"))
    )
    total = sums.where("term = ''").first()
    if total is None:
        return {}

    def rate(column: str, of: int) -> Column:
        return F.log((F.col(column) + 0.5) / F.lit(of + 1.0))

    marked = (
        sums.where((F.col("term") != "") & (F.col("toxic") >= LEAST_DOCS))
        .withColumn("weight", rate("toxic", total.toxic) - rate("clean", total.clean))
        .where(F.col("weight") >= LEAST_WEIGHT)
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term")
        .limit(limit)
        .collect()
    )
    found: dict[str, float] = {}
    for row in sorted(marked, key=lambda r: (len(r.term.removesuffix("*")), r.term)):
        stem = row.term.removesuffix("*")
        shorter = (found.get(stem[:n] + "*") for n in STEMS if n < len(stem))
        if stem == row.term or not any(w is not None and w >= row.weight - 1 for w in shorter):
            found[row.term] = row.weight
    return found


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Coefficients of a ridge logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _chosen(labels: DataFrame, per_class: int) -> tuple[DataFrame, float]:
    """At most ``per_class`` labelled ids of each class, the same at every run.

    Also the logarithm by which the odds of a toxic id among all labels differ from those among the chosen.
    """
    known = labels.select(F.col(labels.columns[0]).alias("id"), F.col(labels.columns[1]).cast("int").alias("toxic"))
    known = known.where(F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    clean, toxic = (max(1.0, counts.get(c, 0) / per_class) for c in (0, 1))
    order = F.xxhash64("id")
    parts = [known.where(F.col("toxic") == c).orderBy(order).limit(per_class) for c in (0, 1)]
    return parts[0].unionByName(parts[1]).dropDuplicates(["id"]), math.log(toxic / clean)


def toxicity_score(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    training_docs: int = TRAINING_DOCS,
) -> Column:
    """The toxicity of ``text_col`` as a column: 0 to 1, toxic from 0.5.

    ``labels`` has an id and 0 or 1; null labels are left out.  At most
    ``training_docs`` documents of each class are learnt from, and the intercept is
    corrected to the classes' ratio among all labels; every document is scored on
    its whole text.  The model is fitted on hits of terms learnt from the
    other half of the training documents, so it knows how far a term can be
    trusted in new text.  Null and empty texts get the score of a text without hits,
    as does every text when no toxic document is labelled.
    """
    sample, odds = _chosen(labels, training_docs)
    chosen = F.broadcast(settle(sample).withColumnRenamed("id", "chosen_id"))
    training = settle(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(chosen, F.col("id") == F.col("chosen_id"))
        .select("text", "toxic", (F.abs(F.xxhash64("text")) % 2).alias("half"))
    )
    counts = count_terms(training)
    weights = learn_terms(counts)
    rows = []
    for half in (0, 1):
        rows += _features(training.where(F.col("half") == half), learn_terms(counts, (1 - half,))).collect()
    x, y = np.array([r.features for r in rows]), np.array([r.toxic for r in rows])
    if len(set(y.tolist())) > 1:
        model = fit_logistic(x, y)
        model[-1] += odds
    else:
        model = np.array([0.0] * 5 + [-5.0])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        lexicon = _lexicon(weights)
        return pd.Series([_score(lexicon.features(t), model) for t in texts], dtype="float64")

    return score(F.col(text_col))


def _score(features: list[float], model: Iterable[float]) -> float:
    *weights, start = model
    z = start + sum(w * f for w, f in zip(weights, features, strict=True))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


_workers: dict[int, Lexicon] = {}


def _lexicon(weights: dict[str, float]) -> Lexicon:
    """This worker's lexicon; what it has matched outlives the task when Spark reuses the worker."""
    key = hash(frozenset(weights.items()))
    if key not in _workers:
        _workers.clear()
        _workers[key] = Lexicon(weights)
    return _workers[key]


def _features(training: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Numbers of the bounded training set, small enough for the driver."""

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = _lexicon(weights)
        for batch in batches:
            yield pd.DataFrame({"features": [lexicon.features(t) for t in batch["text"]], "toxic": batch["toxic"]})

    return training.select("text", "toxic").mapInPandas(seen, "features array<double>, toxic int")
