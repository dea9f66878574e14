"""Runs of words that repeat with a short period, such as looping generated text.

A run is a stretch of consecutive words in which every word equals the one
``period`` words later, for the smallest such period; no neighbouring word
extends it.  Runs of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods
are reported, and ``collapsed`` keeps only the first period of each.

How far two places of a text agree is answered without comparing whole texts:

* Grid.  A run with period ``q`` agrees with itself, ``q`` words later, over at
  least ``s = max(MIN_WORDS - q, (MIN_REPEATS - 1) * q)`` words, so it holds a
  multiple of ``s``.  Only these places are tried, about ``n log n`` of them.
* Cover.  Some places are sampled so that any two places reach samples together
  within ``SPAN`` words.  Those few words are compared directly.
* Samples.  Only the suffixes at samples are sorted, in texts where those words all
  agree.  The common prefix of two is the minimum over the prefixes of neighbours
  between them (a sparse table).

The documents of an Arrow batch are handled together, cut into pieces of about
``PIECE_WORDS`` words; a document is never cut.

Defined results: null texts and texts without words have no runs and collapse
to an empty text; repeated rows each keep a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewise.llm import tables

MIN_WORDS = 24
MIN_REPEATS = 3
PIECE_WORDS = 200_000
# Candidates and comparisons held at a time.
BLOCK = 1_000_000

# Any two residues modulo SPAN reach COVER with one common shift.
SPAN = 31
COVER = (0, 1, 3, 8, 12, 18)


def with_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``runs``, a list of (start, length, period) in words, and ``collapsed``."""
    docs = docs.drop("runs", "collapsed")
    at, names = docs.columns.index(text), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for words in _pieces(batch.column(at)):
                for own, found in zip(words, find_runs(words, min_words, min_repeats)):
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                    collapsed.append(_collapse(own, found))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(runs, _RUNS), pa.array(collapsed, pa.string())],
                [*names, "runs", "collapsed"])

    return tables.map_batches(docs, run, tables.extended(
        docs, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"))


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs and of the rest."""
    found = with_runs(docs.select(key, text), text)
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", _most_repeated()).select(
        key, F.size("runs").cast("bigint").alias("n_runs"), best.start.alias("start"), best.length.alias("length"),
        best.period.alias("period"), F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "runs")


def _most_repeated() -> Column:
    """The run with the greatest length / period; the first of equals."""
    return F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r.length * best.period > best.length * r.period, r).otherwise(best))


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each text, by start and period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    # Longest first, so that the texts long enough for a period are a prefix.
    order = sorted((i for i, t in enumerate(texts) if len(t) >= min_words), key=lambda i: -len(texts[i]))
    if not order:
        return out
    sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
    first = np.r_[0, np.cumsum(sizes + 1)][:-1] + 1
    numbers = _Numbers()
    words = np.empty(int(sizes.sum()) + len(sizes) + 1, dtype=np.int64)
    words[0] = -1
    for k, i in enumerate(order):
        words[first[k]:first[k] + sizes[k]] = list(map(numbers.__getitem__, texts[i]))
        words[first[k] + sizes[k]] = -2 - k  # no two separators agree
    words += len(sizes) + 1
    ahead, back = _Agreement(words, len(sizes)), _Agreement(words[::-1], len(sizes))
    found = [np.empty((0, 3), dtype=np.int64)]
    for place, period in _grid(words, first, sizes, min_words, min_repeats):
        least = np.maximum(min_words, min_repeats * period)
        after = ahead.length(place, place + period)
        before = back.length(len(words) - place, len(words) - place - period)
        length = period + after + before
        long = length >= least
        found.append(np.unique(np.stack([place - before, length, period], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of the smallest period gives the same stretch again.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(first, runs[:, 0], side="right") - 1
    for k, (start, length, period) in zip(text.tolist(), runs.tolist()):
        out[order[k]].append((start - int(first[k]), length, period))
    return out


def _grid(words: np.ndarray, first: np.ndarray, sizes: np.ndarray, min_words: int,
          min_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) where the word at a place of the period's grid comes again one period later."""
    periods = np.arange(1, sizes[0] // min_repeats + 1)
    texts = np.searchsorted(-sizes, -np.maximum(min_words, min_repeats * periods), side="right")
    end = (first + sizes)[texts - 1]  # the words that can hold each period
    step = np.maximum(min_words - periods, (min_repeats - 1) * periods)
    step = np.maximum(step, 1)
    count = np.maximum(0, (end - periods - 1) // step)
    total = np.r_[0, np.cumsum(count)]
    at = 0
    while at < len(periods):
        to = max(at + 1, int(np.searchsorted(total, total[at] + BLOCK, side="right")) - 1)
        which = np.repeat(np.arange(at, to), count[at:to])
        place = (np.arange(len(which)) + total[at] - total[which] + 1) * step[which]
        same = words[place] == words[place + periods[which]]
        for part in np.array_split(np.flatnonzero(same), max(1, int(same.sum()) * SPAN // (4 * BLOCK))):
            yield place[part], periods[which[part]]
        at = to


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Agreement:
    """For how many words two places of ``words`` agree; texts end in separators that never do."""

    def __init__(self, words: np.ndarray, texts: int) -> None:
        self.words = np.r_[words, np.arange(SPAN) + words.max() + 1]
        ends = words <= texts  # separators have the lowest numbers
        self.text = np.cumsum(ends) - ends  # and belong to the text that they end
        self.sorted = np.zeros(texts + 2, dtype=bool)

    def length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        near = self._near(i, j)
        far = np.flatnonzero(near == SPAN)
        if len(far):
            a, b = i[far], j[far]
            if not self.sorted[self.text[a]].all():
                self.sorted[self.text[a]] = True
                self._sort_samples()
            shift = _SHIFT[a % SPAN, b % SPAN]
            x, y = self.rank[self.sample[a + shift]], self.rank[self.sample[b + shift]]
            low, high = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            near[far] = shift + np.minimum(self.table[level, low], self.table[level, high - (1 << level)])
        return near

    def _near(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The same, up to SPAN."""
        ahead = np.arange(SPAN)
        other = self.words[i[:, None] + ahead] != self.words[j[:, None] + ahead]
        return np.where(other.any(axis=1), other.argmax(axis=1), SPAN)

    def _sort_samples(self) -> None:
        n = len(self.words) - SPAN
        place = np.flatnonzero(np.isin(np.arange(SPAN), COVER)[np.arange(n) % SPAN] & self.sorted[self.text])
        self.sample = np.zeros(len(self.words) + SPAN, dtype=np.int64)
        self.sample[place] = np.arange(len(place))
        ranks = [_ranked(*self._blocks(place))]
        width = SPAN
        # Places that still tie hold no separator in their block, so the next sample is in the same text.
        while ranks[-1].max() + 1 < len(place):
            following = ranks[-1][self.sample[np.minimum(place + width, n)]]
            ranks.append(_ranked(ranks[-1], following))
            width *= 2
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        a, b = place[order[:-1]], place[order[1:]]
        common = np.zeros(len(a), dtype=np.int64)
        for rank in ranks[-2::-1]:
            width //= 2
            same = rank[self.sample[np.minimum(a + common, n)]] == rank[self.sample[np.minimum(b + common, n)]]
            common += width * same
        for part in np.array_split(np.arange(len(a)), len(a) * SPAN // (4 * BLOCK) + 1):
            common[part] += self._near(a[part] + common[part], b[part] + common[part])
        table = [common]
        while (half := 1 << (len(table) - 1)) * 2 <= len(common):
            last = table[-1]
            table.append(np.r_[np.minimum(last[:-half], last[half:]), last[-half:]])
        self.table = np.stack(table)

    def _blocks(self, place: np.ndarray) -> list[np.ndarray]:
        """The SPAN words at every place, several to a number, first words first."""
        bits = int(self.words.max()).bit_length()
        each = 63 // bits
        keys = []
        for at in range(0, SPAN, each):
            key = np.zeros(len(place), dtype=np.int64)
            for k in range(at, min(at + each, SPAN)):
                key = key << bits | self.words[place + k]
            keys.append(key)
        return keys


def _ranked(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows by ``keys``, the first one first."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=np.int64)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _shifts() -> np.ndarray:
    out = np.full((SPAN, SPAN), SPAN)
    for a in range(SPAN):
        for b in range(SPAN):
            out[a, b] = next(d for d in range(SPAN) if (a + d) % SPAN in COVER and (b + d) % SPAN in COVER)
    return out


def _pieces(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of every text, in lists of about PIECE_WORDS words."""
    piece, held = [], 0
    for value in column:
        # bytes.split knows ASCII white space only
        words = (value.as_py() or "").encode("utf-8", "surrogatepass").split()
        piece.append(words)
        held += len(words)
        if held >= PIECE_WORDS:
            yield piece
            piece, held = [], 0
    if piece:
        yield piece


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [w for w, k in zip(words, kept.tolist()) if k]
    return b" ".join(words).decode("utf-8", "surrogatepass")


_SHIFT = _shifts()
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
