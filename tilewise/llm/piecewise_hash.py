"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over ``WINDOW`` bytes cuts a text wherever the hash ends in
``level`` zero bits, so a cut depends on the bytes around it alone and an edit
changes only the pieces it touches; at level 0 every byte is a piece.  Each piece
becomes one of 64 letters.

Where a text repeats a phrase all its cuts vanish at the same level.  The level of
a fingerprint is therefore the highest that leaves at least ``LEAST_PIECES``
pieces, none longer than a share of ``WIDEST`` of the text, and all of them are
kept.  The fingerprint also holds the letters at every higher level with a cut:
the level of an edited text can be another one, but the higher of both is in both.
Where even that leaves ``MOST_PIECES`` or more, as in a long row of one character,
2, 4, 8... neighbouring pieces are joined until there are fewer, and the fingerprint
holds this and the next coarser row of letters.

Likeness is the edit distance (insertions and deletions) of letters at the lowest
common level, as a share of their number; letters that share no run of
``COMMON_RUN`` have likeness 0.

Defined results: null texts are empty; the empty fingerprint is like itself only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewise.llm import tables

WINDOW = 7
LEAST_PIECES = 32
WIDEST = 1 / 6
MOST_PIECES = 1024
COMMON_RUN = 3
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = [np.uint64(pow(0x9E3779B97F4A7C15, n, 2**64)) for n in range(4)]


def fingerprint(text: str | None) -> str:
    """``level:letters:letters at the next level:...``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    levels = [np.arange(1, len(data))]  # ends of pieces, without the last
    if len(data) > WINDOW:
        rolling = _BYTES[np.frombuffer(data, np.uint8)[:-1]]
        for step in (1, 2, 3):  # windows of 2, 4 and 7 bytes
            rolling = rolling[:-step] * _POWERS[step] + rolling[step:]
        rolling ^= rolling >> np.uint64(29)
        lowest = rolling & (~rolling + np.uint64(1))  # lowest set bit; zero hashes never cut
        ends = np.flatnonzero(lowest > np.uint64(1))
        lowest = lowest[ends]
        ends += WINDOW
        while len(ends):
            levels.append(ends)
            high = lowest > np.uint64((1 << len(levels)) - 1)
            ends, lowest = ends[high], lowest[high]
    level = len(levels) - 1
    while level and (len(levels[level]) + 1 < LEAST_PIECES or _widest(levels[level], len(data)) > WIDEST * len(data)):
        level -= 1
    ends = levels[level]
    if len(ends) >= MOST_PIECES:
        joined = (len(ends) // MOST_PIECES).bit_length()
        return ":".join([str(100 * (level + 1) + joined),
                         *(_pieces(data, ends[(1 << n) - 1::1 << n]) for n in (joined, joined + 1))])
    return ":".join([str(level), *(_pieces(data, ends) for ends in levels[level:])])


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1; 0 without a common level."""
    if a == b:
        return 1.0
    (level_a, *letters_a), (level_b, *letters_b) = a.split(":"), b.split(":")
    gap = int(level_a) - int(level_b)
    letters_a, letters_b = letters_a[max(0, -gap):], letters_b[max(0, gap):]
    return _similar(letters_a[0], letters_b[0]) if letters_a and letters_b else 0.0


def compare(docs: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the ``fingerprint`` of ``text`` in place of the text.

    Each of the ``others``, further columns of texts, gives way to its own
    ``<name>_fingerprint`` and ``near_<name>``, its likeness to ``text``.
    """
    texts = [text, *others]
    made = ["fingerprint", *(c for name in others for c in (f"{name}_fingerprint", f"near_{name}"))]
    rest = [c for c in docs.columns if c not in texts and c not in made]
    rows = docs.select(*(F.col(f"`{c}`") for c in [*rest, *texts]))
    width = len(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str | None, str] = {}  # a text often stands in several rows of a batch
            prints = []
            for column in batch.columns[width:]:
                values = column.to_pylist()
                for value in values:
                    if value not in known:
                        known[value] = fingerprint(value)
                prints.append([known[value] for value in values])
            columns = [pa.array(prints[0], pa.string())]
            for other in prints[1:]:
                columns += [pa.array(other, pa.string()), pa.array([*map(likeness, prints[0], other)], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *columns], [*rest, *made])

    kinds = ", ".join(f"`{c}` {'double' if i and i % 2 == 0 else 'string'}" for i, c in enumerate(made))
    return tables.map_batches(rows, run, tables.extended(rows.select(*(F.col(f"`{c}`") for c in rest)), kinds))


def _widest(ends: np.ndarray, size: int) -> int:
    return max(int(ends[0]), size - int(ends[-1]), int((ends[1:] - ends[:-1]).max(initial=0)))


def _pieces(data: bytes, ends: np.ndarray) -> str:
    """One letter for each piece.

    Equal pieces in a row take turns of eight letters, or two texts that each
    repeat one phrase would often be a row of the same letter.
    """
    letters, start, last, turn = [], 0, b"", 0
    for end in [*ends.tolist(), len(data)]:
        piece = data[start:end]
        turn = turn + 2 & 15 if piece == last else 1
        letters.append(LETTERS[zlib.crc32(piece) * turn >> 20 & 63])
        start, last = end, piece
    return "".join(letters) if data else ""


def _similar(a: str, b: str) -> float:
    """Share of letters that stay when ``a`` is edited into ``b``."""
    if a == b:
        return 1.0
    runs = [{x[i:i + COMMON_RUN] for i in range(len(x) - COMMON_RUN + 1)} for x in (a, b)]
    if runs[0].isdisjoint(runs[1]):
        return 0.0
    total, same = len(a) + len(b), len(os.path.commonprefix([a, b]))
    a, b = a[same:], b[same:]
    # longest common subsequence of the rest, one bit per letter of a
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for letter in b:
        match = row & places.get(letter, 0)
        row = (row + match | row - match) & full
    return 2 * (same + len(a) - row.bit_count()) / total
