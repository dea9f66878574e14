"""Near-duplicate groups by MinHash against a comparison of all pairs of sets."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tilewise.llm import minhash


def word_sets(text, width=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_of_all_pairs(rows, percent=85):
    """doc_id, set size and smallest reachable id, for rows with unique ids."""
    sets = {d: word_sets(t) for d, t in rows}
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return sorted((d, len(s), top(d)) for d, s in sets.items())


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = ["", None, " \n\t", "one two", "One  TWO", "one two three", "É é é é é é", "é é é é é é"]
    for _ in range(12):  # chains of edits, so that far copies are linked through nearer ones only
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 400))]
        for _ in range(rng.randrange(1, 25)):
            words = edited(rng, words, rng.randrange(0, 1 + len(words) // 60))
            texts.append(" ".join(words))
    common = [f"c{i}" for i in range(150)]
    for _ in range(60):  # a large shared passage with own endings just around the limit
        texts.append(" ".join(common + [f"o{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 40))]))
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == groups_of_all_pairs(rows)


def test_groups_of_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = minhash.document_groups(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(tuple(r)[:3] for r in found.collect()) == groups_of_all_pairs(rows)
    assert found.where("kept <> (doc_id = component_id)").count() == 0


def test_nulls_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text), (5, text), (None, text), (7, None), (None, None), (9, text + " x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1))
    got = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 46, 5), (5, 46, 5), (None, 46, 5), (7, 0, 7), (None, 0, None), (9, 47, 5)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_stars_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PART_CLASSES", 20)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(edited(rng, base, rng.randrange(1, 8)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == groups_of_all_pairs(rows)


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(1)
    every = np.uint64(0x5555555555555555)
    for share in (0.5, 0.7, 0.85, 0.95):
        estimates = []
        for _ in range(60):
            x = rng.integers(0, 2**63, 1000, dtype=np.uint64)
            same = int(round(1000 * 2 * share / (1 + share)))
            y = np.r_[x[:same], rng.integers(0, 2**63, 1000 - same, dtype=np.uint64)]
            a, b = minhash._packed(np.stack([minhash._minima(x), minhash._minima(y)]))
            d = a ^ b
            differing = int(np.bitwise_count((d | d >> np.uint64(1)) & every).sum())
            estimates.append(1 - differing / 160 / 0.75)
        assert abs(np.mean(estimates) - share) < 0.02
