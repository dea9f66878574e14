"""Periodic runs against a search of every period in every text."""

import hashlib
import random

from pyspark.sql import functions as F

from tilewise.llm import periodic_runs


def every_run(words, min_words=24, min_repeats=3):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, min_repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(count, seed):
    """Random words, with stretches that loop, copies of other texts and texts of a single word."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = [rng.choice("abcdefgh" if rng.random() < 0.5 else "ab") for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            loop = [rng.choice("abcxyz") for _ in range(rng.randrange(1, 40))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (loop * 9)[:rng.randrange(1, 9 * len(loop))]
        texts.append(rng.choice(texts) if texts and rng.random() < 0.2 else [w.encode() for w in words])
    return texts


def test_runs_equal_a_search_of_every_period():
    for seed in range(12):
        texts = made_up_texts(60, seed) + [[b"a"] * 500, [b"a", b"b"] * 300, [], [b"a"] * 23, [b"a"] * 24]
        assert periodic_runs.find_runs(texts) == [every_run(t) for t in texts]
    for least, repeats in ((1, 2), (5, 4)):
        texts = made_up_texts(40, 99)
        assert periodic_runs.find_runs(texts, least, repeats) == [every_run(t, least, repeats) for t in texts]


def test_a_text_that_loops_far_beyond_the_cover():
    loop = [str(i).encode() for i in range(700)]
    text = [b"x", b"y", *loop * 5, b"z"]
    assert periodic_runs.find_runs([text, loop, text]) == [[(2, 3500, 700)], [], [(2, 3500, 700)]]
    # copies whose ends lie at every distance from a sampled place
    for cut in range(31):
        ending = (loop[:40] * 9)[:300 + cut]
        assert periodic_runs.find_runs([ending, loop, ending]) == [[(0, 300 + cut, 40)], [], [(0, 300 + cut, 40)]]


def test_report_with_nulls_repeated_rows_and_clashing_columns(spark):
    looping = "once " + "a b\tc " * 20 + "end"
    rows = [(1, looping, 7), (1, looping, 7), (2, None, None), (3, " \n ", 1), (None, "just words", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs.run_report(docs)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = sorted(map(tuple, found.drop("runs").collect()), key=str)
    loop = (1, 1, 1, 60, 3, 20_000, sha("1,60,3\n"), sha("once a b c end"))
    empty = (0, None, None, None, None, sha(""))
    assert got == sorted([loop, loop, (2, *empty, sha("")), (3, *empty, sha("")), (None, *empty, sha("just words"))], key=str)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
    extra = docs.withColumnRenamed("runs", "start").withColumn("period", F.lit(1))
    assert periodic_runs.with_runs(extra).columns == [*extra.columns, "runs", "collapsed"]


def test_the_run_with_most_repeats_is_the_first_of_equals(spark):
    text = "a b " * 15 + "x " + "c d " * 15 + "y " + "e " * 29
    row = periodic_runs.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 62, 29, 1, 29_000)
    text = "a b " * 15 + "x " + "c d " * 15
    row = periodic_runs.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 30, 2)
