"""Benchmark decontamination by Wu-Manber search over words.

A test item is searched as all its windows of ``window`` consecutive words (an
item with fewer words is one window).  The search looks at the last two words
of the current position: a shift table says how far the next possible match is
away, so most words are never looked at; where the shift is zero, the digest of the
position's words picks the windows in the bucket of those two words, and the items'
text confirms them.

Documents are searched where they lie, without a shuffle.  The windows travel
to the tasks in blocks of ``BLOCK_CHARS`` characters of items, one pass each,
so a benchmark of any size can be searched; a longer item is cut into pieces that
overlap by all but one word of a window.

Words are runs of digits, letters and all characters beyond ASCII, after A-Z
are lower-cased.  Defined results: null and empty texts have no words; items
without words match nothing; an item without an id marks words but has no name
to report; items that share an id count once.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm import tables

WINDOW_WORDS = 10
# Characters of benchmark text whose windows are held in a task at a time.
BLOCK_CHARS = 8_000_000

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables over word windows, one set for each window length.

    Windows are kept as digests and places in the items' own text, where a find is confirmed.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.names: list[str | None] = []
        text = bytearray()
        lengths: dict[int, list[tuple[int, int, list[bytes]]]] = defaultdict(list)
        for name, item in items:
            words = split_words(item)
            if words:
                lengths[min(window, len(words))].append((len(self.names), len(text), words))
                self.names.append(name)
                text += b" ".join(words) + b" "
        self.text = bytes(text)
        self.tables = [self._tables(size, found) for size, found in sorted(lengths.items())]

    def _tables(self, size: int, items: list[tuple[int, int, list[bytes]]]) -> tuple:
        mask = (1 << (8 * sum(len(words) for _, _, words in items)).bit_length()) - 1
        block = min(2, size)
        farthest = min(size - block + 1, 255)
        shifts = bytearray([farthest]) * (mask + 1)
        keys, places, owners = array("Q"), array("Q"), array("Q")
        for number, place, words in items:
            slots = [crc32(b, crc32(a)) & mask for a, b in pairwise(words)] if block > 1 else [crc32(w) & mask for w in words]
            for i, slot in enumerate(slots):
                shifts[slot] = min(shifts[slot], max(size - block - i, 0))
            for i in range(len(words) - size + 1):
                end = place + sum(map(len, words[i:i + size])) + size
                keys.append(slots[i + size - block] << 32 | crc32(self.text[place:end]))
                places.append(place)
                owners.append(number)
                place += len(words[i]) + 1
        order = np.lexsort((owners, keys))
        keys, places, owners = (np.frombuffer(v, np.uint64)[order] for v in (keys, places, owners))
        # equal windows are one entry with several owners
        fresh = np.r_[True, keys[1:] != keys[:-1]]
        for i in np.flatnonzero(~fresh):
            fresh[i] = self._window(int(places[i]), size) != self._window(int(places[i - 1]), size)
        first = np.flatnonzero(fresh)
        return (size, mask, bytes(shifts), array("Q", keys[first].tobytes()), array("I", places[first].astype(np.uint32).tobytes()),
                array("I", np.r_[first, len(keys)].astype(np.uint32).tobytes()), array("I", owners.astype(np.uint32).tobytes()))

    def _window(self, place: int, size: int) -> bytes:
        end = place
        for _ in range(size):
            end = self.text.index(b" ", end) + 1
        return self.text[place:end]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges (start, end) inside an occurrence, joined, and the names of the items found."""
        ranges, found, text, total = [], set(), self.text, len(words)
        for size, mask, shifts, keys, places, first, owners in self.tables:
            end = size
            while end <= total:
                slot = (crc32(words[end - 1], crc32(words[end - 2])) if size > 1 else crc32(words[end - 1])) & mask
                shift = shifts[slot]
                if shift:
                    end += shift
                    continue
                window = b" ".join(words[end - size:end]) + b" "
                key = slot << 32 | crc32(window)
                at = bisect_left(keys, key)
                while at < len(keys) and keys[at] == key:
                    if text.startswith(window, places[at]):
                        ranges.append((end - size, end))
                        found.update(owners[first[at]:first[at + 1]])
                    at += 1
                end += 1
        return _joined(ranges), {self.names[i] for i in found}


def pieces(items: DataFrame, window: int, chars: int) -> DataFrame:
    """``items`` (name, text), texts of over ``chars`` characters cut into pieces that share ``window - 1`` words."""
    words = F.array_remove(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    step = max(chars // 8, 1)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(step))
    short = F.coalesce(F.length("text"), F.lit(0)) <= chars
    cut = (items.where(~short).select("name", words.alias("words"))
           .select("name", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i + 1, step + window - 1), " "))).alias("text")))
    return items.where(short).unionByName(cut)


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (ranges of word numbers) and ``hit_items`` (sorted ids)."""
    spark = docs.sparkSession
    chosen = items.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text")).distinct()
    chosen = pieces(chosen, window, BLOCK_CHARS // 16)
    size = chosen.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    docs = docs.drop("n_words", "hit_words", "hit_items")
    columns = docs.columns
    out = docs.withColumns({"n_words": F.lit(0).cast("bigint"), "hit_words": F.lit(None).cast(_RANGES_SQL),
                            "hit_items": F.lit(None).cast("array<string>")})
    for block in range(blocks):
        rows = chosen.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        search = spark.sparkContext.broadcast(WindowSearch([tuple(r) for r in rows], window))
        out = tables.map_batches(out, _searcher(search, columns.index(text), len(columns)),
                                 tables.extended(docs, f"n_words bigint, hit_words {_RANGES_SQL}, hit_items array<string>"))
    return out


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which items."""
    found = find_items(tables.read(spark, root, "documents").select("doc_id", "text"),
                       tables.read(spark, root, "benchmark"))
    hit = F.aggregate("hit_words", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents of ``docs`` in which no window of a benchmark item occurs."""
    found = find_items(tables.apart(docs, "text"), items)
    return tables.rejoined(found.where(F.size("hit_words") == 0), docs.columns)


def _searcher(search, at: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = search.value.find
        for batch in batches:
            counts, ranges, items = [], [], []
            for value, old_ranges, old_items in zip(batch.column(at), batch.column(width + 1).to_pylist(),
                                                    batch.column(width + 2).to_pylist()):
                words = split_words(value.as_py())
                found, names = find(words)
                found = _joined([*found, *((r["start"], r["end"]) for r in old_ranges or ())])
                counts.append(len(words))
                ranges.append([{"start": s, "end": e} for s, e in found])
                items.append(sorted({*(old_items or ()), *(n for n in names if n is not None)}))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array(counts, pa.int64()), pa.array(ranges, _RANGES),
                 pa.array(items, pa.list_(pa.string()))], batch.schema.names)

    return run


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(r) for r in out]


_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RANGES_SQL = "array<struct<start: bigint, end: bigint>>"
