"""Near-duplicate documents by SimHash and a self-join of binary tries.

Fingerprints are 64 majority votes over the hashes of word shingles.  Two
documents are linked when their fingerprints differ in at most
``max_bits`` bits; a component of linked documents is one near-duplicate
group, named by its smallest document id.

The join works on distinct fingerprints.  With ``b`` blocks of bits and a
budget of ``e`` differing bits, at least ``b - e`` blocks of a linked pair
agree, so one trie per choice of ``b - e`` blocks, with those blocks as its
top levels, holds every linked pair below one node.  Each such node is a
Spark group; inside it node pairs are traversed together, counting the bits
that differ so far, and dropped beyond the budget.

Defined results: a null text is empty; a text without words has fingerprint
zero and links like any other; repeated rows each keep a row; a null
``doc_id`` never names a group unless all its documents lack one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.operators.components import connected_components
from tilewise.session import discard, materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# A trie node with more fingerprints than this is joined in pieces.
UNIT_FINGERPRINTS = 20_000
# Node pairs with at most this many fingerprint pairs are compared directly.
LEAF_PAIRS = 256
# Node pairs expanded at a time; bounds the memory of a traversal.
FRONTIER = 500_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased (A-Z) word shingles of ``text``."""
    # bytes.lower and bytes.split know ASCII letters and ASCII white space only
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    ends = [*gaps.tolist(), len(joined)]
    starts = [0, *(gaps + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1:] or ends[-1:])])
    count = len(hashes) // 8
    # eight bits are counted at a time, in the bytes of one number, for 255 hashes at most
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).view(np.uint64).reshape(count, 8)
    ones = np.add.reduceat(bits, np.arange(0, count, 255), axis=0).view(np.uint8).reshape(-1, 64)
    return int(np.packbits(ones.sum(axis=0, dtype=np.int64) * 2 > count).view(">u8")[0])


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, simhash) for every row; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [key, "simhash"])

    kind = dict(docs.dtypes)[key]
    return tables.map_batches(docs.select(key, text), run, f"`{key}` {kind}, simhash bigint")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``simhash`` values within ``max_bits`` bits.

    Every group of fingerprints joined by such links is connected by the rows
    returned; links that follow from others are left out.
    """
    total = prints.count()
    blocks = _block_count(total, max_bits)
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (bounds[i + 1] - bounds[i])) - 1) << bounds[i] for i in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    keys = F.array(*[F.struct(F.lit(i).alias("trie"), F.col("simhash").bitwiseAND(F.lit(_signed(m))).alias("node"))
                     for i, m in enumerate(masks)])
    placed = prints.select("simhash", F.explode(keys).alias("k")).select("k.trie", "k.node", "simhash")
    sizes = placed.groupBy("trie", "node").agg(F.count("*").alias("n")).where("n > 1")
    units = placed.join(sizes, ["trie", "node"]).select("trie", "node", _pieces().alias("piece"), "simhash")
    units = units.repartition("trie", "node", "piece").sortWithinPartitions("trie", "node", "piece", "simhash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, values in _whole_groups(batches):
            a, b = _trie_join(groups, values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return tables.map_batches(units, run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, simhash, component) per document; component is the smallest key reachable."""
    prints = materialize(with_fingerprints(docs, key, text, shingle_words), "simhash")
    distinct = materialize(prints.groupBy("simhash").agg(F.min(key).alias("first")), "simhash-distinct")
    roots = connected_components(near_links(distinct.select("simhash"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "simhash"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    names = materialize(grouped.join(smallest, "root").select("simhash", "component"), "simhash-groups")
    discard(distinct)
    return prints.join(names, "simhash").select(key, "simhash", "component")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (hex), component_id."""
    found = near_duplicates(tables.read(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Documents are told apart by id and text, so that different texts under a
    repeated id are judged alone; whole repeated rows leave one row.
    """
    name = F.struct(F.col("doc_id"), F.xxhash64("text"))
    found = near_duplicates(docs.select("text", name.alias("_name")), "_name")
    kept = materialize(found.where("_name = component").groupBy("_name").agg(F.count("*").alias("_rows")),
                       "simhash-kept")
    rows = tables.apart(docs, "doc_id", "text").withColumn("_name", name).join(kept.select("_name"), "_name", "left_semi")
    if not kept.where("_rows > 1").isEmpty():
        rows = rows.dropDuplicates(["_name"])
    return tables.rejoined(rows, docs.columns)


def _block_count(total: int, max_bits: int) -> int:
    """Fewest blocks whose exact-match node holds about 64 random fingerprints or fewer."""
    blocks = max_bits + 1
    while total >> (64 * (blocks - max_bits) // blocks) > 64:
        blocks += 1
    return blocks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _pieces() -> Column:
    """Work units of a node: one for most, and all pairs of parts for a crowded one.

    A crowded node's fingerprints are dealt into ``s`` parts by hash; unit
    (i, j) joins parts i and j, so every pair still meets and no unit holds
    more than about two parts.
    """
    parts = F.ceil(F.col("n") * 2 / F.lit(UNIT_FINGERPRINTS)).cast("int")
    part = F.pmod(F.xxhash64("simhash"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1),
                        lambda other: F.least(part, other) * parts + F.greatest(part, other))
    return F.explode(F.when(F.col("n") > UNIT_FINGERPRINTS, pairs).otherwise(F.array(F.lit(0))))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows as (group number, fingerprint) arrays that never cut a group."""
    held: list[list[np.ndarray]] = []
    count = 0

    def emit(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, values = columns[:3], columns[3]
        new = np.zeros(len(values), dtype=bool)
        for k in keys:
            new[1:] |= k[1:] != k[:-1]
        groups = np.cumsum(new)
        order = np.lexsort((values.view(np.uint64), groups))
        return groups[order], values.view(np.uint64)[order]

    for batch in batches:
        held.append([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)])
        count += batch.num_rows
        if count < UNIT_FINGERPRINTS:
            continue
        columns = [np.concatenate(c) for c in zip(*held)]
        last = np.ones(count, dtype=bool)
        for c in columns[:3]:
            last &= c == c[-1]
        cut = count - int(last.sum())  # rows are sorted, so the last group is a suffix
        if cut:
            yield emit([c[:cut] for c in columns])
        held, count = [[c[cut:] for c in columns]], count - cut
    if count:
        yield emit([np.concatenate(c) for c in zip(*held)])


def _trie_join(groups: np.ndarray, values: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one group, reduced to (member, root) stars.

    A trie node is a range of the sorted values.  A frontier entry is a pair
    of nodes at one depth and the number of differing bits on their paths.
    """
    n = len(values)
    roots = np.arange(n)
    edge = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
    ones: dict[int, np.ndarray] = {}
    start = np.stack([edge[:-1], edge[1:], edge[:-1], edge[1:], np.zeros(len(edge) - 1, dtype=np.int64)])
    stack = [(0, start)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        size = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
        leaf = (size <= LEAF_PAIRS) | (depth == 64)
        _compare(pairs[:, leaf], size[leaf], values, roots, budget)
        pairs = pairs[:, ~leaf]
        if not pairs.shape[1]:
            continue
        if depth not in ones:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.r_[0, np.cumsum(bit.astype(np.int64))]
        count = ones[depth]
        a0, a1, b0, b1, errors = pairs
        a_mid = a1 - (count[a1] - count[a0])
        b_mid = b1 - (count[b1] - count[b0])
        same = a0 == b0  # a node against itself: (1, 0) repeats (0, 1)
        children = np.concatenate([
            np.stack([a0, a_mid, b0, b_mid, errors]),
            np.stack([a_mid, a1, b_mid, b1, errors]),
            np.stack([a0, a_mid, b_mid, b1, errors + 1]),
            np.stack([a_mid, a1, b0, b_mid, errors + 1])[:, ~same],
        ], axis=1)
        alive = (children[4] <= budget) & (children[1] > children[0]) & (children[3] > children[2])
        alive &= ~((children[0] == children[2]) & (children[1] - children[0] == 1))
        if alive.any():
            stack.append((depth + 1, children[:, alive]))
    roots = _settle(roots)
    member = np.flatnonzero(roots != np.arange(n))
    return values[member], values[roots[member]]


def _compare(pairs: np.ndarray, size: np.ndarray, values: np.ndarray, roots: np.ndarray, budget: int) -> None:
    """Compare all values of small node pairs and join the roots of those that link."""
    step = max(1, FRONTIER * 4 // max(1, int(size.max(initial=1))))
    for at in range(0, pairs.shape[1], step):
        a0, _, b0, b1, _ = pairs[:, at:at + step]
        many = size[at:at + step]
        which = np.repeat(np.arange(len(many)), many)
        index = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)
        width = (b1 - b0)[which]
        i, j = a0[which] + index // width, b0[which] + index % width
        near = (np.bitwise_count(values[i] ^ values[j]) <= budget) & (i != j)
        _unite(roots, i[near], j[near])


def _unite(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    if not len(i):
        return
    while True:
        roots[:] = _settle(roots)
        a, b = roots[i], roots[j]
        apart = a != b
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])


def _settle(roots: np.ndarray) -> np.ndarray:
    while True:
        further = roots[roots]
        if np.array_equal(further, roots):
            return roots
        roots = further
