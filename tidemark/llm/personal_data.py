"""Personal data found by patterns and by weakly supervised labelers.

Mail addresses, network addresses, card numbers and phone numbers have fixed
forms and count as soon as their check holds.  Other tokens may be secrets or
numbers of a person: pattern, word-list and context labelers vote on them,
expectation-maximisation estimates how reliable each labeler is, and a logistic
span classifier trained on the outcome decides.  All rows are handled by column
expressions; only counts of vote patterns, at most a few dozen, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import settle
from tidemark.llm.text import whole_text

# A match can only begin where a run of its first characters begins, or right after
# the match before (\G); with possessive runs, long tokens take linear time.
_MAIL_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
_DIGIT_START = r"(?:\G|(?<![0-9]))"

#: Fixed kinds in the order in which they are listed.
PATTERNS = {
    "email": _MAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _DIGIT_START + r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: What the labelers vote on: long tokens of letters and digits, and grouped local numbers.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{16,}+",
    "number": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9.-])",
}

#: Words that announce a secret or a personal number.
ANNOUNCING = (
    "password", "passwd", "pwd", "secret", "token", "key", "auth", "bearer", "credential",
    "tel", "phone", "fax", "mobile", "call", "cell", "ssn", "account", "passport",
)

#: Characters before a candidate that the context labelers see.
CONTEXT = 24

VOTES = {
    "pattern": r"^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Za-z]{2,4}[_-][A-Za-z0-9_]{16,}|\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4})$",
    "word list": r"(?i)(?:" + "|".join(ANNOUNCING) + r")[^A-Za-z]{0,8}$",
    "context": r"[=:]\s*[\"']?$",
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right doubled."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: d.try_cast("int") * (i % 2 + 1))
    total = F.aggregate(F.filter(values, F.isnotnull), F.lit(0), lambda s, v: s + F.when(v > 9, v - 9).otherwise(v))
    return total % 10 == 0


def valid(kind: Column, match: Column) -> Column:
    """Whether a match of a fixed kind passes that kind's check."""
    digits = _digits(match)
    parts = F.split(match, r"\.")
    small = F.forall(parts, lambda p: F.regexp_like(p, F.lit(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", small)
        .when(kind == "card", F.length(digits).between(16, 19) & _luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _pieces(kind: str, pattern: str) -> Column:
    """The text before each match, and the match; null for the rest of the text."""
    gaps = F.split("text", pattern, -1).alias("gap")
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match")
    return F.transform(
        F.arrays_zip(gaps, found),
        lambda pair, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("i"),
            F.length(pair["gap"]).alias("gap"),
            pair["match"].alias("match"),
            F.right(pair["gap"], F.lit(CONTEXT)).alias("before"),
        ),
    )


def matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``row, kind, start, end, match, before`` of each match in ``(row, text)``.

    Positions are code points, found by adding up the lengths of matches and of the
    text between them.
    """
    found = [_pieces(kind, pattern) for kind, pattern in patterns.items()]
    pieces = texts.select("row", F.explode(F.flatten(F.array(*found))).alias("m")).select("row", "m.*")
    upto = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(upto)
    return (
        pieces.where("match is not null")
        .withColumn("end", end)
        .select("row", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before")
    )


@dataclass
class SpanModel:
    """Logistic weights of the votes, by kind of candidate."""

    weights: dict[str, float]
    start: dict[str, float]

    def score(self) -> Column:
        z = F.lit(0.0)
        for kind, start in self.start.items():
            z = F.when(F.col("kind") == kind, F.lit(start)).otherwise(z)
        for vote, weight in self.weights.items():
            z = z + F.col(vote).cast("double") * F.lit(weight)
        return 1 / (1 + F.exp(-z))


def label_probabilities(counts: dict[tuple, int], steps: int = 100) -> dict[tuple, float]:
    """Probability that each vote pattern marks personal data, without labels.

    ``counts`` maps ``(kind, vote, vote, ...)`` to its number of candidates.
    Labelers are taken as independent given the truth; each has a rate of votes on
    true and on false candidates, which expectation-maximisation estimates from
    where a majority starts it.
    """
    votes = range(1, max(map(len, counts), default=1))
    truth = {p: (sum(p[1:]) + 0.5) / (len(p)) for p in counts}
    for _ in range(steps):
        real = sum(n * truth[p] for p, n in counts.items())
        false = sum(n * (1 - truth[p]) for p, n in counts.items())
        share = (real + 1) / (real + false + 2)
        hit = {v: (sum(n * truth[p] for p, n in counts.items() if p[v]) + 2) / (real + 3) for v in votes}
        miss = {v: (sum(n * (1 - truth[p]) for p, n in counts.items() if p[v]) + 1) / (false + 3) for v in votes}
        for p in counts:
            a, b = share, 1 - share
            for v in votes:
                a, b = a * (hit[v] if p[v] else 1 - hit[v]), b * (miss[v] if p[v] else 1 - miss[v])
            truth[p] = a / (a + b)
    return truth


def train_spans(counts: dict[tuple, int], truth: dict[tuple, float], steps: int = 500) -> SpanModel:
    """Logistic regression of the estimated truth on votes and kind, by gradient steps."""
    kinds, names = sorted({p[0] for p in counts}), list(VOTES)
    model = SpanModel(dict.fromkeys(names, 0.0), dict.fromkeys(kinds, 0.0))
    total = sum(counts.values()) or 1
    for _ in range(steps):
        slopes, starts = dict.fromkeys(names, 0.0), dict.fromkeys(kinds, 0.0)
        for p, n in counts.items():
            z = model.start[p[0]] + sum(model.weights[v] * x for v, x in zip(names, p[1:], strict=True))
            error = n / total * (truth[p] - 1 / (1 + math.exp(-z)))
            starts[p[0]] += error
            for v, x in zip(names, p[1:], strict=True):
                slopes[v] += error * x
        for group, change in ((model.weights, slopes), (model.start, starts)):
            for k, by in change.items():
                group[k] += 4 * (by - 1e-4 * group[k])
    return model


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, base, spans``, arrays of ``(place, start, end, kind)``.

    ``base`` are the fixed kinds, ``spans`` also the candidates that the classifier
    accepts and no base span overlaps.  ``place`` is the kind's place in the list of
    kinds, by which arrays are sorted, then by start.  Null and empty texts have
    none.  Each row is searched by itself, so repeated rows give repeated results.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    names = [*PATTERNS, *CANDIDATES]
    place = F.array_position(F.array(*map(F.lit, names)), F.col("kind")).cast("int")
    found = settle(matches(texts, PATTERNS | CANDIDATES).where(valid(F.col("kind"), F.col("match"))))
    base = found.where(F.col("kind").isin(*PATTERNS))
    voted = found.where(F.col("kind").isin(*CANDIDATES)).select(
        "row", "kind", "start", "end",
        *(
            F.regexp_like("match" if vote == "pattern" else "before", F.lit(pattern)).cast("int").alias(vote)
            for vote, pattern in VOTES.items()
        ),
    )
    counts = {tuple(r)[:-1]: r.n for r in voted.groupBy("kind", *VOTES).agg(F.count("*").alias("n")).collect()}
    model = train_spans(counts, label_probabilities(counts))
    accepted = voted.where(model.score() >= 0.5).select("row", "kind", "start", "end")
    span = F.struct(place.alias("place"), "start", "end", "kind")
    per_row = (
        base.select("row", "kind", "start", "end")
        .unionByName(accepted)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("every"))
        .withColumn("base", F.filter("every", lambda s: s["place"] <= len(PATTERNS)))
    )
    apart = F.filter(
        "every",
        lambda s: (s["place"] <= len(PATTERNS))
        | ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    none = F.array().cast(per_row.schema["base"].dataType)
    return texts.select("row", "id").join(per_row.select("row", "base", apart.alias("spans")), "row", "left").select(
        "id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans")
    )
