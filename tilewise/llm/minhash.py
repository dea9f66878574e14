"""Near-duplicate documents by b-bit MinHash, confirmed on their full word shingles.

A document's set holds its distinct shingles of ``shingle_words`` lower-cased
(A-Z) words.  Two documents are linked when the intersection of their sets is at
least ``percent`` per cent of the union; a component of linked documents is one
near-duplicate group, named by its smallest document id.

* Equal sets form one class, and only classes are compared.
* Bands.  ``BANDS`` keys of ``BAND_ROWS`` minima each put similar sets into a
  common bucket.  A pair at 85 per cent misses all buckets once in 10^8 cases.
* Stars.  Each bucket has a centre, the class that meets most others.  A class goes to
  the centres of its buckets, about one or two, so a pair that shares a bucket meets
  at its centre, and a group of copies is sent once, not once per band.
* Signatures.  The ``BITS`` low bits of every minimum are kept.  Counting the ones that
  differ, corrected for chance agreement, estimates the similarity of a candidate pair;
  pairs more than ``SLACK`` standard errors below the limit are left out.  All others
  are compared by their full sets, and a star returns no more links than it has classes.

Defined results: a text of fewer words has the whole sequence as its only shingle;
texts without words, or null, have an empty set and are linked with nothing;
repeated rows each keep a row; a null ``doc_id`` never names a group unless all its
documents lack one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.llm.repeats import with_row_name
from tilewise.llm.simhash import _settle, _unite
from tilewise.operators.components import connected_components
from tilewise.session import discard, materialize

SHINGLE_WORDS = 5
PERCENT = 85
BANDS = 32
BAND_ROWS = 5
BITS = 2
SLACK = 6
# A star with more classes or shingles than this is cut into parts, and each pair of parts is compared alone.
PART_CLASSES = 1_000
PART_SHINGLES = 500_000
# Bytes of texts, and words of compared bits, held at a time.
HELD_BYTES = 8_000_000
BLOCK = 2_000_000
# Words whose hashes a worker remembers.
KNOWN_WORDS = 1_000_000

_MINIMA = BANDS * BAND_ROWS
_LONGS = -(-_MINIMA * BITS // 64)
_RANDOM = np.random.default_rng(5)
_FLIP = _RANDOM.integers(0, 2**32, (_MINIMA, 1), dtype=np.uint32)
_TIMES = _RANDOM.integers(0, 2**32, (_MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_BAND_MIX = _RANDOM.integers(0, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
_WORD_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, shingle_words: int = SHINGLE_WORDS, known: dict | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``."""
    # bytes.lower and bytes.split know ASCII letters and ASCII white space only
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    known = _WordHashes() if known is None else known
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(shingle_words, len(words))
    out = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        out = out * _WORD_MIX + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(out ^ (out >> np.uint64(29)))


def with_signatures(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row its name and key, ``n_shingles``, a digest of the set, its band keys and its packed signature."""
    named = with_row_name(docs.select(key, text), key, text).select("row_a", "row_b", key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            n = batch.num_rows
            sizes, digests, minima = np.zeros(n, np.int64), [], np.zeros((n, _MINIMA), np.uint32)
            for i, value in enumerate(batch.column(3)):
                found = shingles(value.as_py(), shingle_words, known)
                sizes[i] = len(found)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                if len(found):
                    minima[i] = _minima(found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes), pa.array(digests, pa.binary()),
                 _lists(_band_keys(minima)), _lists(_packed(minima))],
                ["row_a", "row_b", key, "n_shingles", "digest", "buckets", "signature"])

    return tables.map_batches(named, run, f"row_a bigint, row_b bigint, `{key}` {dict(docs.dtypes)[key]}, "
                              "n_shingles bigint, digest binary, buckets array<bigint>, signature array<bigint>")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component) per document; component is the smallest key reachable."""
    prints = materialize(with_signatures(docs, key, text, shingle_words), "minhash")
    classes = prints.where("n_shingles > 0").groupBy("digest").agg(
        F.min(key).alias("first"), F.min(F.struct("row_a", "row_b", "n_shingles", "buckets", "signature")).alias("one"))
    # The numbers stay as they are because they are written here.
    classes = materialize(classes.select("digest", "first", "one.*").withColumn("id", F.monotonically_increasing_id()),
                          "minhash-classes")
    links = _links(docs, classes, key, text, shingle_words, percent)
    roots = connected_components(links)
    named = classes.select("digest", "first", "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("root", F.coalesce("root", "id"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    names = materialize(named.join(smallest, "root").select("digest", "component"), "minhash-groups")
    discard(classes, links)
    out = prints.select(key, "n_shingles", "digest").join(names, "digest", "left")
    return out.select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component"))
                      .otherwise(F.col(key)).alias("component"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    found = near_duplicates(tables.read(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


def _links(docs: DataFrame, classes: DataFrame, key: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between classes that connect every near-duplicate group."""
    placed = classes.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = materialize(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "minhash-buckets")
    members = materialize(placed.join(shared, "bucket"), "minhash-members")
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    centres = members.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", "id")).getField("id").alias("star"))
    stars = materialize(members.join(centres, "bucket").select("star", "id", "n_shingles").distinct(), "minhash-stars")
    units = _units(stars).join(classes.select("id", "row_a", "row_b", "signature"), "id")
    texts = with_row_name(docs.select(key, text), key, text).select("row_a", "row_b", text)
    rows = units.join(texts, ["row_a", "row_b"]).select("star", "unit", "part", "id", "signature", text)
    rows = rows.repartition("star", "unit").sortWithinPartitions("star", "unit", F.col("id") != F.col("star"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for table in tables.whole_groups(batches, 2, HELD_BYTES):
            star, unit, part, ident = (table.column(i).to_numpy() for i in range(4))
            signatures = table.column(4).combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, _LONGS)
            texts = table.column(5)
            edge = np.flatnonzero(np.r_[True, (star[1:] != star[:-1]) | (unit[1:] != unit[:-1]), True]).tolist()
            for at, to in zip(edge, edge[1:]):
                sets = [shingles(texts[i].as_py(), shingle_words, known) for i in range(at, to)]
                a, b = linked(sets, signatures[at:to], part[at:to], percent)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(ident[at:to][a]), pa.array(ident[at:to][b])], ["a", "b"])

    links = materialize(tables.map_batches(rows, run, "a bigint, b bigint"), "minhash-links")
    discard(shared, members, stars)
    return links


def _units(stars: DataFrame) -> DataFrame:
    """(star, unit, part, id): the classes of a large star dealt into parts, a unit for each pair of parts."""
    size = F.greatest(F.count("*") / F.lit(PART_CLASSES), F.sum("n_shingles") / F.lit(PART_SHINGLES))
    parts = stars.groupBy("star").agg(F.when(size > 2, F.ceil(size)).otherwise(1).cast("int").alias("parts"))
    dealt = stars.join(parts, "star").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    units = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least("part", other) * F.col("parts") + F.greatest("part", other))
    return dealt.select("star", F.explode(units).alias("unit"), "part", "id")


def linked(sets: list[np.ndarray], signatures: np.ndarray, part: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, root) that connect the sets which are similar enough; of two parts, only pairs across."""
    n = len(sets)
    size = np.array([len(x) for x in sets], dtype=np.int64)
    bits = _shared_bits(sets, size)
    across = part.min() != part.max()
    most, every = _most_different(percent), np.uint64(sum(1 << k for k in range(0, 64, BITS)))
    roots = np.arange(n)
    later = np.arange(n - 1, -1, -1)
    total = np.r_[0, np.cumsum(later)]
    at, to = 0, 1  # the centre settles most pairs before they are tried
    while at < n - 1:
        i = np.repeat(np.arange(at, to), later[at:to])
        j = i + 1 + np.arange(len(i)) + total[at] - total[i]
        fits = (roots[i] != roots[j]) & (np.minimum(size[i], size[j]) * 100 >= np.maximum(size[i], size[j]) * percent)
        if across:
            fits &= part[i] != part[j]
        i, j = i[fits], j[fits]
        differ = signatures[i] ^ signatures[j]
        folded = differ
        for shift in range(1, BITS):
            folded = folded | differ >> np.uint64(shift)
        near = np.bitwise_count(folded & every).sum(axis=1, dtype=np.int64) <= most
        i, j = i[near], j[near]
        step = max(1, BLOCK // bits.shape[1])
        for k in range(0, len(i), step):
            x, y = i[k:k + step], j[k:k + step]
            both = np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64)
            same = 100 * both >= percent * (size[x] + size[y] - both)
            _unite(roots, x[same], y[same])
        roots = _settle(roots)
        at, to = to, max(to + 1, int(np.searchsorted(total, total[to] + BLOCK // _LONGS, side="right")) - 1)
    member = np.flatnonzero(roots != np.arange(n))
    return member, roots[member]


def _shared_bits(sets: list[np.ndarray], size: np.ndarray) -> np.ndarray:
    """One row of bits per set, with a bit for every shingle that several sets hold."""
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    kept = shared[number]
    bit = (np.cumsum(shared) - 1)[number[kept]]
    row = np.repeat(np.arange(len(sets)), size)[kept]
    width = int(shared.sum()) // 64 + 1
    bits = np.zeros(len(sets) * width, dtype=np.uint64)
    if len(bit):
        word = row * width + bit // 64  # ascending, as every set is sorted
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        bits[word[first]] = np.bitwise_or.reduceat(np.uint64(1) << (bit % 64).astype(np.uint64), first)
    return bits.reshape(len(sets), width)


def _most_different(percent: int) -> int:
    """Differing minima, of all, beyond which a pair is surely below ``percent``."""
    p = (1 - percent / 100) * (1 - 2.0 ** -BITS)
    return int(_MINIMA * p + SLACK * (_MINIMA * p * (1 - p)) ** 0.5)


def _minima(found: np.ndarray) -> np.ndarray:
    """Smallest value of the set under every hash function."""
    out = np.full(_MINIMA, 2**32 - 1, dtype=np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(out, ((short[at:at + 2048] ^ _FLIP) * _TIMES).min(axis=1), out=out)
    return out


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = (minima.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64) * _BAND_MIX).sum(axis=2, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(31))) * _WORD_MIX + np.arange(BANDS, dtype=np.uint64)


def _packed(minima: np.ndarray) -> np.ndarray:
    each = 64 // BITS
    padded = np.zeros((len(minima), _LONGS * each), dtype=np.uint64)
    padded[:, :_MINIMA] = minima & np.uint32((1 << BITS) - 1)
    return (padded.reshape(-1, _LONGS, each) << (np.arange(each, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64)


def _lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), pa.array(values.reshape(-1).view(np.int64)))
