"""Quality classifier: a factorisation machine over words, structure and length.

A document becomes a sparse vector: its distinct words hashed into ``BUCKETS``
places, statistics of its structure (shares of kinds of characters, repeated
words and lines, word and line lengths), and its length class as metadata.  The
machine adds a linear part and all pairwise interactions, whose weights are dot
products of ``RANK`` numbers per place; by the identity
``sum_{i<j} <v_i, v_j> x_i x_j = ((sum v_i x_i)^2 - sum (v_i x_i)^2) / 2``
scoring takes time in proportion to the words of the document.

Training uses at most ``SAMPLE_ROWS`` labelled documents outside the held-out
fold.  Defined results: null and empty texts are scored as a document without
words; without any label every document scores 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.llm.sampling import labelled_texts

BUCKETS = 4096
RANK = 8
SAMPLE_ROWS = 3000
THRESHOLD = 0.3
LENGTH_CLASSES = 24

# kinds of bytes: lower case, upper case, digit, white space, beyond ASCII; else punctuation
_KINDS = np.array([1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57
                   else 4 if b in b" \t\n\r\x0b\x0c" else 5 if b >= 128 else 0 for b in range(256)], np.uint8)
STATISTICS = 14
PLACES = BUCKETS + STATISTICS + LENGTH_CLASSES


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(places, values) of the non-zero features of ``text``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    distinct = {zlib.crc32(w) % BUCKETS for w in set(data.lower().split())}
    lines = data.split(b"\n")
    count, size = max(1, len(words)), max(1, len(data))
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=6) / size
    letters = kinds[1] + kinds[2] + kinds[5]
    same = np.fromiter(map(eq, words, islice(words, 1, None)), bool, max(0, len(words) - 1))
    # a run of one word ends where the next word differs
    longest = int(np.diff(np.concatenate(([-1], np.flatnonzero(~same), [len(words) - 1]))).max())
    statistics = [
        *kinds, kinds[2] / letters if letters else 0.0,
        len(set(words)) / count, len(set(lines)) / len(lines),
        int(same.sum()) / count, longest / count,
        min(1.0, size / count / 20), min(1.0, count / len(lines) / 100),
        sum(not w.isalnum() and w.isascii() for w in words) / count,
    ]
    places = np.array([*distinct, *range(BUCKETS, BUCKETS + STATISTICS),
                       BUCKETS + STATISTICS + min(LENGTH_CLASSES - 1, len(data).bit_length())], np.int32)
    values = np.ones(len(places), np.float32)
    values[:len(distinct)] = 1 / np.sqrt(max(1, len(distinct)))
    values[len(distinct):-1] = statistics
    return places, values


class FactorisationMachine:
    """Bias, linear weights and ``RANK`` interaction factors per place."""

    def __init__(self, places: int = PLACES, rank: int = RANK, seed: int = 1):
        self.bias = np.float32(0)
        # column 0 is the linear weight, the others are the factors
        self.weights = np.random.default_rng(seed).normal(0, 0.05, (places, rank + 1)).astype(np.float32)
        self.weights[:, 0] = 0

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 150,
            rate: float = 0.05, decay: float = 1e-3) -> FactorisationMachine:
        """Adam on the logistic loss over all rows at once."""
        x = np.zeros((len(rows), len(self.weights)), np.float32)
        for i, (places, values) in enumerate(rows):
            x[i, places] = values
        squares = x * x
        mean, variance = np.zeros_like(self.weights), np.zeros_like(self.weights)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = np.float32(np.log(share / (1 - share)))
        for step in range(1, steps + 1):
            sums = x @ self.weights
            factors = self.weights[:, 1:]
            margin = self.bias + sums[:, 0] + (sums[:, 1:] ** 2 - squares @ factors ** 2).sum(1) / 2
            error = (_sigmoid(margin) - labels).astype(np.float32) / len(rows)
            slope = np.empty_like(self.weights)
            slope[:, 0] = error @ x
            slope[:, 1:] = x.T @ (error[:, None] * sums[:, 1:]) - factors * (error @ squares)[:, None]
            slope += decay * self.weights / len(self.weights) ** 0.5
            mean = 0.9 * mean + 0.1 * slope
            variance = 0.99 * variance + 0.01 * slope ** 2
            self.weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(variance / (1 - 0.99 ** step)) + 1e-7)
            self.bias -= np.float32(rate * error.sum())
        return self

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        moved = self.weights[places] * values[:, None]
        sums = moved.sum(0)
        return float(_sigmoid(self.bias + sums[0] + (sums[1:] ** 2 - (moved[:, 1:] ** 2).sum(0)).sum() / 2))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit the machine on a bounded sample of labelled documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([p for p, _ in found], pa.list_(pa.int32())),
                 pa.array([v for _, v in found], pa.list_(pa.float32()))], ["doc_id", "label", "places", "values"])

    sample = tables.map_batches(labelled_texts(docs, labels, label, rows), run,
                                "doc_id bigint, label int, places array<int>, values array<float>")
    found = sample.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id").to_pydict()
    if not found["label"]:
        machine = FactorisationMachine()
        machine.weights[:] = 0
        return machine
    vectors = [(np.array(p), np.array(v, np.float32)) for p, v in zip(found["places"], found["values"])]
    return FactorisationMachine().fit(vectors, np.array(found["label"], np.float32))


def score(docs: DataFrame, machine: FactorisationMachine, text: str = "text") -> DataFrame:
    """``docs`` with the column ``score``, the probability of good quality."""
    model = docs.sparkSession.sparkContext.broadcast(machine)
    docs = docs.drop("score")
    at, columns = docs.columns.index(text), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(*features(t.as_py())) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*columns, "score"])

    return tables.map_batches(docs, run, tables.extended(docs, "score double"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and class of every document."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, tables.read(spark, root, "labels")))
    return scored.select("doc_id", tables.held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts."""
    scored = score(tables.apart(docs, "doc_id", "text"), train(docs, labels))
    return tables.rejoined(scored.where(F.col("score") >= THRESHOLD), docs.columns)
