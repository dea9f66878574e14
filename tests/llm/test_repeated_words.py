"""Cutting passages of repeated words against a search of all word strings."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tilewise.llm import repeats


def without_repeated_words(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    kept = []
    for w in words:
        cut = {k for i in range(len(w) - width + 1) if count[tuple(w[i:i + width])] > 1 for k in range(i, i + width)}
        kept.append([x for i, x in enumerate(w) if i not in cut])
    return kept


def test_passages_just_over_the_minimum_are_cut_everywhere(spark):
    rng = random.Random(6)
    new = lambda n: [f"{rng.choice('aàxyz')}{rng.randrange(10**6)}" for _ in range(n)]
    passages = [new(n) for n in (49, 50, 51, 52, 60, 75, 300)]
    texts = [None, "", " \n", " ".join(passages[1]), "same " * 70]
    for _ in range(60):
        parts = [new(rng.randrange(40)) for _ in range(3)]
        parts[1:1] = rng.sample(passages, rng.randrange(3))
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit(1))
    found = repeats.without_repeats(docs)
    assert found.columns == docs.columns
    rows = {r.doc_id: r.text for r in found.collect()}
    assert [re.findall(r"[^\x20\x09-\x0D]+", rows[i] or "") for i in range(len(texts))] == without_repeated_words(texts, 50)
    unchanged = [i for i, t in enumerate(texts) if rows[i] == t]
    assert {0, 1, 2} <= set(unchanged) and len(unchanged) > 10


def test_only_digests_are_grouped(spark, monkeypatch):
    """The bytes around an anchor must not travel with every interval that is compared."""
    grouped, rank = [], repeats._rank
    monkeypatch.setattr(repeats, "_rank", lambda spots, *rest: grouped.append(spots.dtypes) or rank(spots, *rest))
    rng = random.Random(8)
    passage, *others = ("".join(rng.choices("abcdefgh ", k=n)) for n in (700, 300, 400, 500))
    docs = spark.createDataFrame([(i, o + passage + o[::-1]) for i, o in enumerate(others)], "doc_id long, text string")
    assert [len(r.removed) for r in repeats.remove_repeats(docs).collect()] == [1, 1, 1]
    assert grouped and not [t for spots in grouped for _, t in spots if t in ("binary", "string")]


def test_all_words_of_a_text_are_coded_at_once():
    rng = random.Random(9)
    words = ["a", "b", "ab", "ba", "abba", "baab", "é", "\x1c", "a\x00", "x" * 4096, "x" * 4097, "x" * 9000,
             *(f"{rng.randrange(10**9):x}" for _ in range(2000))]
    text = "".join(rng.choice([" ", "\n", "\t\r", " \x0b\x0c "]) + w for w in words * 2).encode()
    codes = repeats.word_codes(text)
    size = repeats.CODE_CHARS
    found = [codes[i:i + size] for i in range(0, len(codes), size)]
    assert found[:len(words)] == found[len(words):] and len(set(found)) == len(set(words))
    assert [repeats.word_codes(w.encode()) for w in words[:12]] == found[:12]
    assert repeats.word_codes(b"") == repeats.word_codes(b" \n ") == ""
