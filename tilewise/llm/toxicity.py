"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read the classes of a clause's words side by side, as one
composed machine: insults and threats add weight, a target near them raises it,
a negation before them lowers it, and reported speech (someone says that ...)
lowers it too.  Only clauses that end in an accepting state count: those with an
insult or a threat.  A target is optional, as many insults name none.  Unlike in a
lone word list, quotations and denials weigh less.

The insult words are learned from labelled documents: words and word beginnings
that are far more common in toxic ones.  The closed classes (negation, targets,
reporting and threatening verbs) are short lists in four languages.  A logistic
curve, fitted on the same bounded sample, turns the clause weights into a score.

Defined results: null and empty texts have no clause and get the lowest score;
without labels only threats count, with a fixed curve.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.llm.sampling import labelled_texts

SAMPLE_ROWS = 12_000
THRESHOLD = 0.5
# Word beginnings of this many letters are lexicon entries beside whole words.
STEM = 4
# An entry is learned from at least this many toxic texts and this ratio of shares.
LEAST_TEXTS = 3
LEAST_RATIO = 12.0

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

# Closed word classes in English, French, German and Spanish.
WORD_CLASSES = {
    THREAT: "kill hurt destroy beat stab shoot tuer frapper töten schlagen matar golpear",
    TARGET: "you your yourself he she they them tu toi vous du dich euch tú usted ustedes",
    NEGATION: "not never no isn't aren't don't ne pas jamais nicht kein nie nunca jamás",
    REPORT: "said says claimed wrote quoted called dit écrit sagte schrieb dijo escribió",
}

# Each transducer: state -> {word class: (next state, factor on the clause weight)}.
# A class that is not listed leaves the state as it is.
ATTACK = {0: {INSULT: (1, 1.0), THREAT: (1, 1.0)}, 1: {}}
AIM = {0: {TARGET: (1, 1.5)}, 1: {}}
DENIAL = {0: {NEGATION: (1, 1.0)}, 1: {INSULT: (0, 0.3), THREAT: (0, 0.2)}}
QUOTATION = {0: {REPORT: (1, 0.5)}, 1: {}}
GRAMMAR = (ATTACK, AIM, DENIAL, QUOTATION)

_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")


def tokens(text: str | None) -> list[str]:
    """Lower-case words, typographic apostrophes made plain, and the marks that end a clause."""
    return _TOKEN.findall((text or "").lower().replace("’", "'"))


def compose(transducers: tuple = GRAMMAR) -> dict:
    """One machine that runs all transducers side by side and multiplies their factors."""
    table = {}
    for state in product(*transducers):
        for word_class in range(1, 6):
            moves = [t[s].get(word_class, (s, 1.0)) for t, s in zip(transducers, state)]
            table[state, word_class] = tuple(m[0] for m in moves), float(np.prod([m[1] for m in moves]))
    return table


class Grammar:
    """The composed machine with its lexicon: word or beginning -> (class, weight)."""

    def __init__(self, insults: dict[str, float]):
        self.table = compose()
        self.start = tuple(0 for _ in GRAMMAR)
        self.lexicon = {w: (c, 4.0 if c == THREAT else 0.0) for c, words in WORD_CLASSES.items() for w in words.split()}
        self.lexicon |= {w: (INSULT, weight) for w, weight in insults.items()}
        self.curve = (-3.0, 1.0, 0.5)

    def clauses(self, text: str | None) -> list[float]:
        """Weights of the clauses that end in an accepting state."""
        found, lexicon, table = [], self.lexicon, self.table
        state, weight, factor = self.start, 0.0, 1.0
        for token in [*tokens(text), "."]:
            if len(token) == 1 and not token.isalpha():
                if state[0]:
                    found.append(weight * factor)
                state, weight, factor = self.start, 0.0, 1.0
                continue
            entry = lexicon.get(token) or lexicon.get(token[:STEM] + "*")
            if entry:
                state, change = table[state, entry[0]]
                if entry[0] in (INSULT, THREAT):
                    weight += entry[1] * change
                else:
                    factor *= change
        return found

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Weight of the heaviest clause, and of all clauses together on a log scale."""
        weights = self.clauses(text)
        return max(weights, default=0.0), float(np.log1p(sum(weights)))

    def score(self, text: str | None) -> float:
        heaviest, total = self.evidence(text)
        a, b, c = self.curve
        return float(1 / (1 + np.exp(-np.clip(a + b * heaviest + c * total, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> Grammar:
    """Learn the insult lexicon and the score curve from a bounded sample."""
    sample = labelled_texts(docs, labels, label, rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("label").to_pylist()):
                words = {t for t in tokens(text.as_py()) if t[0].isalpha()}
                seen[toxic].update(words | {w[:STEM] + "*" for w in words if len(w) > STEM})
                seen[toxic][""] += 1  # the texts themselves
        terms = [*seen[0].keys() | seen[1].keys()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([seen[0][t] for t in terms], pa.int64()),
             pa.array([seen[1][t] for t in terms], pa.int64())], ["term", "clean", "toxic"])

    counts = tables.map_batches(sample, count, "term string, clean bigint, toxic bigint")
    summed = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # An entry is at least LEAST_RATIO times as common in toxic texts, which few words are.
    whole = counts.where("term = ''").agg(F.sum("clean").alias("all_clean"), F.sum("toxic").alias("all_toxic")).first()
    all_clean, all_toxic = whole[0] or 0, whole[1] or 0
    if not all_toxic or not all_clean:
        return Grammar({})
    ratio = (F.col("toxic") / all_toxic) / ((F.col("clean") + 0.5) / all_clean)
    entries = summed.where((F.col("term") != "") & (F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
    grammar = Grammar({r["term"]: float(np.log(r["ratio"])) for r in entries.select("term", ratio.alias("ratio")).collect()})
    model = docs.sparkSession.sparkContext.broadcast(grammar)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.evidence(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([f[0] for f in found], pa.float64()),
                 pa.array([f[1] for f in found], pa.float64())], ["label", "heaviest", "total"])

    # Equal evidence is summed first, so the driver sees few rows.
    evidence = tables.map_batches(sample, weigh, "label int, heaviest double, total double").groupBy(
        "label", F.round("heaviest", 1).alias("heaviest"), F.round("total", 1).alias("total")).count().toPandas()
    grammar.curve = _fit_curve(evidence.to_numpy(dtype=float))
    return grammar


def _fit_curve(rows: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """Logistic regression by damped Newton steps; rows of (label, heaviest, total, count)."""
    x = np.column_stack([np.ones(len(rows)), rows[:, 1:3]])
    w = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (rows[:, 3] * (rows[:, 0] - p)) - 0.1 * w
        curvature = (x * (rows[:, 3] * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w += np.clip(np.linalg.solve(curvature, slope), -1, 1)
    return tuple(w)


def score(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """``docs`` with the column ``score``, the probability that the text is toxic."""
    model = docs.sparkSession.sparkContext.broadcast(grammar)
    docs = docs.drop("score")
    at, columns = docs.columns.index(text), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(t.as_py()) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*columns, "score"])

    return tables.map_batches(docs, run, tables.extended(docs, "score double"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and class of every document."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, tables.read(spark, root, "labels")))
    return scored.select("doc_id", tables.held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
