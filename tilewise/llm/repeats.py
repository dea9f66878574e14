"""Removal of long repeated passages, wherever they start.

Every byte covered by a ``min_bytes`` string that also starts anywhere else in
the corpus is removed, in all its occurrences.  The result is that of a suffix
array over the whole corpus, but none is built: strings are grouped by digests at
a sample of positions that loses nothing:

* Anchors.  Every ``min_bytes`` string picks one position inside itself, the
  smallest hash of 32 bytes.  Equal strings pick the same position, so a
  string start can be named by its anchor and its distance to it, and each
  anchor speaks for a whole interval of starts.
* Digests.  Spark groups the intervals by two digests: of the bytes that all
  strings of the interval share, and of the bytes that any of them touches.
  If the shared bytes are unique, so are all the strings; if all bytes occur
  again, so do all the strings.  Either way the interval is finished.
* Narrowing.  What remains lies at the edge of a repeated passage.  Its
  intervals are cut to the fixed ``WIDTHS``, which lengthens the shared bytes,
  and grouped again, until an interval is one start and its shared bytes are the
  whole string.  Only digests are grouped; the bytes around an anchor are stored
  once and meet the intervals that are still unfinished.

Defined results: a null text is empty; texts shorter than ``min_bytes`` are
kept whole; rows that repeat both id and text count as separate occurrences;
the text form also drops characters that a cut broke.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.session import discard, materialize

MIN_BYTES = 400
MIN_WORDS = 50
CODE_CHARS = 6
GRAM = 32
# Widths, in starts, of the intervals that are ranked after the anchors' own.
WIDTHS = (64, 8, 1)

_MULTIPLIER = 0x9E3779B97F4A7C15
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_CODE_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_CODE_SHIFTS = np.arange(64 - 6 * CODE_CHARS, 64, 6, dtype=np.uint64)
_ROW = ["row_a", "row_b"]
_SPOT = "row_a bigint, row_b bigint, anchor bigint, low int, high int, shared bigint, touched bigint"
_PIECE = "row_a bigint, row_b bigint, anchor bigint, low int, high int, at bigint, piece binary"


def repeated_starts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    min_bytes: int = MIN_BYTES) -> DataFrame:
    """(row_a, row_b, first, last): runs of byte offsets where a repeated string starts.

    ``row_a`` and ``row_b`` name a document as in ``with_row_name``.
    """
    return _starts(with_row_name(docs, key, text).select(*_ROW, text), min_bytes)


def _starts(named: DataFrame, min_bytes: int) -> DataFrame:
    """``repeated_starts`` of rows that are a name and a text."""
    ranked = _rank(materialize(_anchor_spots(named, min_bytes), "anchors"), F.xxhash64(*_ROW, "anchor"))
    found = [_repeated(ranked)]
    pieces = materialize(_cut_out(named, _unfinished(ranked), min_bytes).withColumn(
        "spot", F.monotonically_increasing_id()), "passage-edges")
    spots = pieces
    for width in WIDTHS:
        ranked = _rank(materialize(_narrower(spots, width, min_bytes), "passage-edges"), F.col("spot"))
        found.append(_repeated(ranked))
        spots = pieces.drop("low", "high").join(_unfinished(ranked).select("spot", "low", "high"), "spot")
    discard(pieces)
    starts = found[0]
    for more in found[1:]:
        starts = starts.union(more)
    return starts


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   min_bytes: int = MIN_BYTES, as_text: bool = False) -> DataFrame:
    """``docs`` with added columns ``kept`` (binary) and ``removed``.

    With ``as_text``, ``kept`` is a string without the characters that a cut broke.

    ``removed`` lists the maximal removed runs as (start, length) in bytes of
    the original UTF-8 text.
    """
    docs = docs.drop("kept", "removed", "_runs", *_ROW)
    starts = repeated_starts(docs, key, text, min_bytes)
    runs = starts.groupBy(*_ROW).agg(F.collect_set(F.struct("first", "last")).alias("_runs"))
    named = with_row_name(docs, key, text)
    joined = named.join(runs, _ROW, "left").drop(*_ROW)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index(text)
        for batch in batches:
            kept, removed = [], []
            for value, found in zip(batch.column(at), batch.column(len(columns)).to_pylist()):
                data = (value.as_py() or "").encode("utf-8", "surrogatepass")
                spans = _merge(found or (), min_bytes)
                removed.append([{"start": s, "length": e - s} for s, e in spans])
                edges = [0, *(x for span in spans for x in span), len(data)]
                parts = [data[s:e] for s, e in zip(edges[::2], edges[1::2])]
                kept.append("".join(p.decode("utf-8", "ignore") for p in parts) if as_text else b"".join(parts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, _SPANS)],
                [*columns, "kept", "removed"])

    return tables.map_batches(joined, run, tables.extended(
        docs, f"kept {'string' if as_text else 'binary'}, removed array<struct<start: bigint, length: bigint>>"))


def removed_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document, and a digest of what is left."""
    found = remove_repeats(tables.read(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.octet_length(tables.text_or_empty()).cast("bigint").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["length"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` counted again.

    A passage is a string of ``min_words`` words that also starts anywhere else,
    whatever the white space between them.  Each word is written as a code of
    ``CODE_CHARS`` letters, so that words can be searched like bytes.
    """
    own = [c for c in (key, text, "n_chars") if c in docs.columns]
    named = with_row_name(tables.apart(docs, *own), key, text)
    starts = _starts(_word_codes(named.select(*_ROW, text)), min_words * CODE_CHARS)
    runs = starts.groupBy(*_ROW).agg(F.collect_set(F.struct("first", "last")).alias("_runs"))
    joined = named.join(runs, _ROW, "left").drop(*_ROW)
    columns = joined.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index(text)
        for batch in batches:
            values = batch.column(at).to_pylist()
            for i, found in enumerate(batch.column(len(columns)).to_pylist()):
                if found:
                    values[i] = _without_words(values[i], _word_spans(found, min_words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.string()) if k == at else c for k, c in enumerate(batch.columns[:-1])], columns)

    out = tables.map_batches(joined, run, joined.drop("_runs").schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(tables.text_or_empty(text)).cast(dict(docs.dtypes)["n_chars"]))
    return tables.rejoined(out, docs.columns)


def _word_codes(named: DataFrame) -> DataFrame:
    """Replace every text by ``codes``: a fixed number of letters for each of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [word_codes((v.as_py() or "").encode("utf-8", "surrogatepass")) for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes, pa.string())], [*_ROW, "codes"])

    return tables.map_batches(named, run, "row_a bigint, row_b bigint, codes string")


def word_codes(data: bytes) -> str:
    """``CODE_CHARS`` letters for each word of ``data``, all words at once.

    A word's code is the upper part of a sum over its bytes: the random number of
    the byte times that of its place in the word.
    """
    letters = np.frombuffer(b" %b " % data, np.uint8)
    inside = _IN_WORD[letters]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return ""
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    letters = letters[inside]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    sums = np.add.reduceat(_byte_values()[letters] * _place_values(int(lengths.max() - 1) // 4096)[place], first)
    return _CODE_LETTERS[(sums[:, None] >> _CODE_SHIFTS) & np.uint64(63)].tobytes().decode("ascii")


def _word_spans(runs: list[dict], min_words: int) -> list[tuple[int, int]]:
    """Repeated words as ranges, from runs of offsets in their codes."""
    whole = [{"first": -(-r["first"] // CODE_CHARS), "last": r["last"] // CODE_CHARS} for r in runs]
    return _merge([r for r in whole if r["first"] <= r["last"]], min_words)


def _without_words(text: str, spans: list[tuple[int, int]]) -> str:
    data = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    edges = [0, *(x for s, e in spans for x in (words[s][0], words[e - 1][1])), len(data)]
    return b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2])).decode("utf-8", "surrogatepass")


def with_row_name(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add the 128-bit name of a row's id and text, which is never null."""
    return docs.withColumns({"row_a": F.xxhash64(F.lit(1), key, text), "row_b": F.xxhash64(text, key, F.lit(2))})


def anchors(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of ``data``: position, hash, and the first and last start that picks it."""
    table = _byte_values()
    grams, width, power = table[np.frombuffer(data, np.uint8)], 1, _MULTIPLIER
    while width < GRAM:
        grams = grams[:-width] * np.uint64(power) + grams[width:]
        width, power = width * 2, power * power % 2**64
    grams *= np.uint64(0xD6E8FEB86659FD93)
    # The upper half ranks a position; the lower half is the position, which settles ties.
    picks = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    window, covered = min_bytes - GRAM + 1, 1
    while covered * 2 <= window:
        picks = np.minimum(picks[:-covered], picks[covered:])
        covered *= 2
    rest = window - covered
    picks = np.minimum(picks[:len(picks) - rest], picks[rest:])
    change = np.flatnonzero(picks[1:] != picks[:-1])
    first, last = np.concatenate(([0], change + 1)), np.concatenate((change, [len(picks) - 1]))
    position = (picks[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return position, grams[position], first, last


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _place_values(block: int) -> np.ndarray:
    """A random number for each place of a word, up to the end of ``block`` of 4,096 places."""
    return _place_blocks(1 << block.bit_length())


@cache
def _place_blocks(blocks: int) -> np.ndarray:
    return np.concatenate([np.random.default_rng([11, b]).integers(0, 2**64, 4096, dtype=np.uint64) for b in range(blocks)])


def _anchor_spots(named: DataFrame, min_bytes: int) -> DataFrame:
    """One row per anchor: the starts it speaks for, as distances low..high before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, digest = [], xxhash.xxh64_intdigest
            a, b = (batch.column(i).to_numpy() for i in range(2))
            for i, value in enumerate(batch.column(2)):
                data = (value.as_py() or "").encode("utf-8", "surrogatepass")
                if len(data) < min_bytes:
                    continue
                position, shared, first, last = anchors(data, min_bytes)
                touched = np.fromiter((digest(data[s:e + min_bytes]) for s, e in zip(first.tolist(), last.tolist())),
                                      np.uint64, len(first))
                same = np.ones(len(first), dtype=np.int64)
                parts.append((a[i] * same, b[i] * same, position, position - last, position - first,
                              shared.view(np.int64), touched.view(np.int64)))
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, _SPOT_TYPES)], _SPOT_NAMES)

    return tables.map_batches(named, run, _SPOT)


def _rank(spots: DataFrame, me: Column) -> DataFrame:
    """Keep the spots that may repeat, with ``repeats`` and ``open``.

    ``repeats``: all its bytes occur again, so its starts are repeated.
    ``open``: other spots share its inner bytes only, so narrower intervals
    must decide; of equal ones, the spot with the smallest number ``me`` stands for all.
    """
    classes = materialize(spots.groupBy("shared", "touched").agg(F.count("*").alias("n"), F.min(me).alias("first_of")),
                          "passage-ranks")
    mixed = materialize(classes.groupBy("shared").agg(F.count("*").alias("k")).where("k > 1").select(
        "shared", F.lit(True).alias("mixed")), "passage-ranks")
    wanted = materialize(classes.join(mixed, "shared", "left").where("n > 1 or mixed"), "passage-ranks")
    discard(classes, mixed)
    ranked = materialize(spots.join(wanted, ["shared", "touched"]).withColumns(
        {"repeats": F.col("n") > 1, "open": F.coalesce("mixed", F.lit(False)) & (me == F.col("first_of"))})
        .where("repeats or open").drop("n", "first_of", "mixed", "shared", "touched"), "passage-ranks")
    discard(wanted, spots)
    return ranked


def _repeated(ranked: DataFrame) -> DataFrame:
    return ranked.where("repeats").select(*_ROW, (F.col("anchor") - F.col("high")).alias("first"),
                                          (F.col("anchor") - F.col("low")).alias("last"))


def _unfinished(ranked: DataFrame) -> DataFrame:
    return ranked.where("open").drop("repeats", "open")


def _cut_out(named: DataFrame, spots: DataFrame, min_bytes: int) -> DataFrame:
    """Unfinished anchors with the bytes around them (``piece``, from offset ``at``)."""
    lists = spots.groupBy(*_ROW).agg(F.collect_set(F.struct("anchor", "low", "high")).alias("spots"))
    widest = WIDTHS[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, value, found in zip(*(c.to_pylist() for c in batch.columns)):
                data = value.encode("utf-8", "surrogatepass")
                for spot in found:
                    anchor, low, high = spot["anchor"], spot["low"], spot["high"]
                    at = max(0, anchor - (high // widest + 1) * widest + 1)
                    end = anchor - low // widest * widest + min_bytes
                    rows.append((a, b, anchor, low, high, at, data[at:end]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [*_SPOT_TYPES[:5], pa.int64(), pa.binary()])],
                    [*_SPOT_NAMES[:5], "at", "piece"])

    return tables.map_batches(named.join(lists, _ROW), run, _PIECE)


def _narrower(spots: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Cut every spot into intervals of ``width`` distances, aligned alike at all anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            rows = []
            for a, b, anchor, low, high, at, piece, spot in zip(*(c.to_pylist() for c in batch.columns)):
                for near in range(low // width * width, high + 1, width):
                    far = near + width - 1
                    start, end = anchor - far - at, anchor - near + min_bytes - at
                    shared = digest(piece[anchor - near - at:anchor - far + min_bytes - at], near)
                    # Cut off by the start of the text, equal bytes must also be cut alike.
                    touched = digest(piece[max(0, start):end], max(0, -start))
                    rows.append((a, b, anchor, max(low, near), min(high, far), _signed(shared), _signed(touched), spot))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [*_SPOT_TYPES, pa.int64()])], [*_SPOT_NAMES, "spot"])

    return tables.map_batches(spots.select(*_SPOT_NAMES[:5], "at", "piece", "spot"), run, _SPOT + ", spot bigint")


def _merge(runs: list[dict], min_bytes: int) -> list[tuple[int, int]]:
    """Removed byte ranges, joined where they overlap or touch."""
    out: list[list[int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in runs):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last + min_bytes)
        else:
            out.append([first, last + min_bytes])
    return [tuple(x) for x in out]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


_SPOT_NAMES = ["row_a", "row_b", "anchor", "low", "high", "shared", "touched"]
_SPOT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
