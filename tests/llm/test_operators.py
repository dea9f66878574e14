"""Every corpus operator on small tables, with odd rows, against plain recomputation."""

import hashlib
import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tilewise.llm import (
    decontaminate,
    html_text,
    line_dedup,
    mixing,
    piecewise_hash,
    quality,
    repeats,
    simhash,
    toxicity,
    url_filter,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, removed int, row_a int, path int"


def prose(seed, words=120):
    """Made-up words, so that every seed gives another text."""
    draw = random.Random(seed)
    syllables = ["ba", "ko", "ri", "tu", "ne", "sol", "mar", "vi", "pel", "dó"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts():
    shared = prose(900, 90)
    found = [prose(i) for i in range(12)]
    found[1] = found[0]  # exact copy
    found[3] = found[2][:-30] + "changed end."  # near copy
    found[5] = prose(50, 40) + " " + shared + " " + prose(51, 40)
    found[6] = prose(52, 30) + "\n" + shared + "\n" + prose(53, 10)
    found[7] = "tick tock " * 150  # repeats inside itself
    return [*found, "", None, "one", "Ähre Straße", "a" * 900, prose(77, 6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", 1, 2, 3) for i, t in enumerate(texts)]
    rows += [rows[4], (None, "no id here", None, None, None, None, None, None, None)]  # a repeated row, a null id
    return spark.createDataFrame(rows, DOCS).repartition(3)


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_simhash_groups_match_all_pairs(docs):
    def expected(text):
        words = text.translate({c: c + 32 for c in range(65, 91)}).encode().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(key, expected(text)) for key, text in rows_of(docs)]
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = defaultdict(list)
    for g, (key, _) in zip(group, prints):
        smallest[g].append(key)
    want = Counter((key, p, min((k for k in smallest[g] if k is not None), default=None))
                   for g, (key, p) in zip(group, prints))
    found = simhash.near_duplicates(docs)
    assert Counter((r.doc_id, r.simhash % 2**64, r.component) for r in found.collect()) == want


def test_trie_join_splits_crowded_nodes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "UNIT_FINGERPRINTS", 16)
    monkeypatch.setattr(simhash, "LEAF_PAIRS", 1)
    draw = random.Random(3)
    centre = draw.getrandbits(62)
    values = {centre ^ sum(1 << b for b in draw.sample(range(62), draw.randint(0, 3))) for _ in range(150)}
    values |= {draw.getrandbits(62) for _ in range(50)}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "simhash bigint"))
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    for a in values:
        for b in values:
            if a != b and (a ^ b).bit_count() <= 4:
                assert roots[a] == roots[b]
    assert all(any((a ^ b).bit_count() <= 4 for b in values if b != a) for a in roots)


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 in ids and 1 not in ids and ids.count(4) == 1


def brute_repeats(texts, size):
    data = [t.encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        covered = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                covered[i:i + size] = True
        out.append((int(covered.sum()), hashlib.sha256(bytes(np.frombuffer(d, np.uint8)[~covered])).hexdigest()))
    return out


def test_repeated_passages_match_brute_force(docs):
    rows = rows_of(docs)
    want = Counter((key, *found) for (key, _), found in zip(rows, brute_repeats([t for _, t in rows], 400)))
    found = repeats.remove_repeats(docs).select(
        "doc_id", F.expr("aggregate(removed, 0L, (n, r) -> n + r.length)"), F.sha2("kept", 256)).collect()
    assert Counter(tuple(r) for r in found) == want
    assert sum(n > 0 for _, n, _ in want) >= 6


def test_texts_without_repeats_keep_their_columns(docs, texts):
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert found[0].text == "" and found[8].text == texts[8] and found[13].text is None
    assert found[8].asDict().keys() == set(docs.columns) and found[5].n_chars == len(found[5].text) < len(texts[5])


def test_cuts_drop_broken_characters_only(spark):
    # made-up damage: the replacement character stands in the texts, and é and è differ in their second byte
    shared = prose(901, 90)
    rows = [(1, f"a\ufffdb é{shared}é"), (2, f"c è{shared}è \ufffd"), (3, f"{'ß' * 9}{shared}\u0129")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.kept for r in repeats.remove_repeats(docs, as_text=True).collect()}
    assert found == {1: "a\ufffdb é", 2: "c è \ufffd", 3: "ß" * 9 + "\u0129"}
    # cut by words, the first and last word stay, as each text writes them in its own way
    first, *_, last = shared.split()
    edges = shared[:len(first) + 1] + shared[-len(last) - 1:]
    found = {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()}
    assert found == {1: f"a\ufffdb é{edges}é", 2: f"c è{edges}è \ufffd", 3: f"{'ß' * 9}{edges}\u0129"}


def test_windows_match_plain_search(spark, docs, texts):
    short = "sol Marvi"
    items = [(1, texts[8]), (2, short), (3, None), (4, "..."), (None, texts[9][:200]), (5, texts[17][500:900])]
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: pattern.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    want = Counter()
    for key, text in rows_of(docs):
        own, hit, names = words(text), set(), set()
        for name, item in items:
            w = words(item)
            size = min(10, len(w))
            windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    names |= {str(name)} if name is not None else set()
        want[key, len(own), len(hit), tuple(sorted(names))] += 1
    for block in (10**9, 300):  # one pass, and several
        decontaminate.BLOCK_CHARS, kept = block, decontaminate.BLOCK_CHARS
        found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
        decontaminate.BLOCK_CHARS = kept
        assert Counter((r.doc_id, r.n_words, sum(h.end - h.start for h in r.hit_words), tuple(r.hit_items))
                       for r in found) == want


def test_a_full_block_of_benchmark_text_stays_small():
    draw = random.Random(3)
    vocabulary = prose(1, 5000).split()
    items = [(str(i), " ".join(draw.choices(vocabulary, k=300))) for i in range(500)]
    chars = sum(len(text) for _, text in items)
    search = decontaminate.WindowSearch(items)
    assert len(pickle.dumps(search)) < 12 * chars
    words = decontaminate.split_words(items[7][1])
    assert search.find([b"x", *words[20:45], b"y"]) == ([(1, 26)], {"7"})


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 40), None if i % 5 == 0 else f"s{i % 5}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(table).toPandas()
    sizes = found.groupby(found.source.fillna("~"))["size"].sum()
    left, targets, weights = 1.5 * sizes.sum(), {}, dict(zip(sorted(sizes.index), (3, 1, 2, 3, 1)))
    while True:  # limit sources one after another until no share is above its limit
        share = left / sum(weights[s] for s in sizes.index if s not in targets)
        above = [s for s in sizes.index if s not in targets and share * weights[s] > 2 * sizes[s]]
        if not above:
            break
        for s in above:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]
    targets |= {s: share * weights[s] for s in sizes.index if s not in targets}
    assert found.copies.between(0, 2).all() and len(found) == 3000
    for source, part in found.groupby(found.source.fillna("~")):
        assert part.target.iloc[0] == pytest.approx(targets[source])
        assert abs((part.copies * part["size"]).sum() - targets[source]) <= 40
    again = mixing.mix(table.repartition(5)).toPandas()
    assert dict(zip(found.doc_id, found.copies)) == dict(zip(again.doc_id, again.copies))


def test_mix_of_odd_rows(docs):
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in docs.collect()} - {12, 13}


def test_removed_lines(docs, texts):
    found = {r.doc_id: r for r in line_dedup.remove_repeated_units(docs).collect()}
    assert found[0].kept_text == texts[0] and found[1].kept_text == ""
    assert found[1].removed[0].asDict() == {"start": 0, "length": len(texts[1])}
    assert found[6].kept_text == texts[6] and found[15].kept_text == texts[15]


def test_short_lines_and_scripts_without_spaces(spark):
    rows = [(1, "All rights reserved.\n\n版权所有不得转载\nfirst"), (2, "second\n\nall  rights reserved.\n版权所有不得转载")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.kept_text for r in line_dedup.remove_repeated_units(table).collect()}
    assert found == {1: rows[0][1], 2: "second\n"}
    spared = {r.doc_id: r.kept_text for r in line_dedup.remove_repeated_units(table, min_words=5).collect()}
    assert spared == dict(rows)


def test_fingerprints(docs, texts):
    prints = [piecewise_hash.fingerprint(t) for t in texts]
    assert prints[0] == prints[1] and piecewise_hash.likeness(prints[2], prints[3]) > 0.7
    assert piecewise_hash.likeness(prints[8], prints[9]) < 0.3
    found = piecewise_hash.compare(docs.withColumn("other", F.reverse("text")), others=["other"])
    assert found.columns == [*(c for c in docs.columns if c != "text"), "fingerprint", "other_fingerprint", "near_other"]
    want = Counter((key, piecewise_hash.fingerprint(text), piecewise_hash.fingerprint(text[::-1])) for key, text in rows_of(docs))
    rows = found.collect()
    assert Counter((r.doc_id, r.fingerprint, r.other_fingerprint) for r in rows) == want
    assert all(r.near_other == piecewise_hash.likeness(r.fingerprint, r.other_fingerprint) for r in rows)


def test_fingerprints_of_rows_of_one_character_stay_short():
    rows = [c * 200_000 for c in "-=a"]
    prints = [piecewise_hash.fingerprint(t) for t in rows]
    assert max(map(len, prints)) < 2000
    assert piecewise_hash.likeness(prints[0], prints[1]) < 0.3
    edited = piecewise_hash.fingerprint(rows[0][:150_000] + prose(1, 12_000)[:50_000])
    assert 0.6 < piecewise_hash.likeness(prints[0], edited) < 0.9


def test_fingerprints_of_repeated_phrases():
    phrases = [prose(i, 4) + " " for i in range(300, 340)]
    prints = [piecewise_hash.fingerprint(p * 200) for p in phrases]
    for i, phrase in enumerate(phrases):
        text = phrase * 200
        size = len(text) // 4
        for other in (prose(i, 2000), phrases[i - 1] * 200):
            edited = piecewise_hash.fingerprint(text[:-size] + other[:size])
            assert piecewise_hash.likeness(prints[i], edited) > 0.4
        assert piecewise_hash.likeness(prints[i], prints[i - 1]) < 0.3
    short = {piecewise_hash.fingerprint(f"no {i}") for i in range(100)}
    assert len(short) == 100


def page(body, css="post-12"):
    return (f"<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><li>menu</nav>"
            f"<div class='{css}'>{body}<form>sign up</form></div><div id=comments><p>{'nice ' * 50}</div>"
            f"<footer>foot</footer></body></html>")


def test_main_text_follows_the_host(spark):
    rows = [(i, "https://a.example/x", page(f"<h1>T{i}</h1><p>one\n &amp; <b>two<p>{prose(i)}</p>")) for i in range(4)]
    rows += [(8, "https://a.example/y", page("<p>short", "post-7") + "<section><p>" + "aside text " * 30),
             (9, None, None), (10, "x", ""), (11, "no host", "<p>plain")]
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: r.main_text for r in html_text.extract(table).collect()}
    assert found[1] == f"T1\none & two\n{prose(1)}"
    assert found[8] == "short"  # the host's usual container, not the larger one of this page
    assert (found[9], found[10], found[11]) == ("", "", "plain")


def test_main_text_holds_all_parts_of_the_article(spark):
    long, more = prose(1, 200), prose(2, 60)
    parts = f"<h1>Title</h1><p>intro</p><div class=body><p>{long}</div>"
    sections = f"<section class=a><p>{long}</section><section class=b><p>{more}</section>"
    rows = [(1, "http://a.example", f"<body><a href=#x>skip</a><article>{parts}</article>"),
            (2, "http://b.example", f"<body><a href=#x>skip</a><div class=post>{parts}</div>"),
            (3, "http://c.example", f"<body><article>{sections}</article>"),
            (4, "http://d.example", f"<body><div>{sections}</div>"),
            (5, "http://e.example", f"<body><div class=post><div class=body><p>{long}</div></div>"),
            (6, "http://e.example", f"<body><div class=post>{parts}</div>")]
    found = {r.page_id: r.main_text for r in html_text.extract(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[1] == found[2] == found[6] == f"Title\nintro\n{long}"
    assert found[3] == found[4] == f"{long}\n{more}" and found[5] == long


@pytest.mark.parametrize("body", [
    "<div class='content with-sidebar'>{}</div>", "<div class='sidebar-right content'>{}</div>",
    "<article class='post comments-open'>{}</article>",
    "<div class='sidebar-right content'><article>{}</article></div>", "<form id=page><main>{}</main></form>",
    "<main><div class='content sidebar-right'><article>{}</article></div></main>",
    "<article>{}</article><div class=related><article>other</article></div>",
    "<article>{}<ol class=comment-list><li><article class=comment-body>nice</article></ol></article>",
])
def test_classes_that_only_mention_other_parts(body):
    parts = "<h2 id='related-work'>Work</h2><section id='search'><p>one</p></section><p>two</p>"
    assert html_text.main_text("<body><nav>menu</nav>" + body.format(parts), None) == "Work\none\ntwo"


def test_url_rules_and_model(spark):
    urls = [f"https://www.site{i % 9}.example.net/en/{i}" for i in range(200)]
    urls += [f"http://casino-win.example.net/en/{i}?q=1" for i in range(40)]
    urls += ["http://casinowin.example.net/en/7", None, "none", "HTTP://A.B.Example.ORG/es/1#x", "http://x.com/de/",
             "http://example.org/en/12", "http://org", "http://notorg/x"]
    found = {r.url: r for r in url_filter.filter_urls(spark.createDataFrame([(u, 1) for u in urls],
                                                                            "url string, path int")).collect()}
    assert found[urls[0]].verdict == "allow" and found[urls[200]].verdict == "block"
    assert found["http://casinowin.example.net/en/7"].verdict == "block"
    assert (found[None].host, found[None].path, found["none"].verdict) == ("", "", "allow")
    odd = found["HTTP://A.B.Example.ORG/es/1#x"]
    assert (odd.host, odd.path, odd.rule, odd.verdict) == ("a.b.example.org", "/es/1", "example.org/es/", "block")
    assert found["http://x.com/de/"].rule == "com/de/" and found["http://example.org/en/12"].rule == "example.org/en/1"
    assert found["http://org"].rule is None and found["http://notorg/x"].rule is None


def test_url_model_reads_query_and_fragment(spark):
    urls = [f"https://www.site{i % 9}.example.net/en/{i}?page={i % 5}" for i in range(200)]
    urls += [f"http://www.site{i % 9}.example.net/go?to=casino-win" for i in range(40)]
    urls += ["http://b.example.net/#casino-win"]
    found = {r.url: r.verdict for r in url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls],
                                                                                    "url string")).collect()}
    assert found[urls[0]] == "allow" and found[urls[200]] == found[urls[-1]] == "block"


def test_factorisation_machine_uses_the_identity():
    machine = quality.FactorisationMachine(seed=4)
    places, values = quality.features("Some words, some MORE words\nand 12 lines")
    w = machine.weights
    pairs = sum(float(w[i, 1:] @ w[j, 1:]) * float(a * b) for x, (i, a) in enumerate(zip(places, values))
                for j, b in list(zip(places, values))[:x])
    linear = float(w[places, 0] @ values)
    assert machine.score(places, values) == pytest.approx(1 / (1 + np.exp(-linear - pairs)), abs=1e-4)


def test_repeated_words_count_as_features():
    for text, follow, longest in (("", 0, 0), ("a", 0, 1), ("a b a", 0, 1), ("a a b b b a", 3, 3), ("b a A a a", 1, 2)):
        places, values = quality.features(text)
        found = dict(zip(places.tolist(), values.tolist()))
        count = max(1, len(text.split()))
        assert found[quality.BUCKETS + 9] == pytest.approx(follow / count)
        assert found[quality.BUCKETS + 10] == pytest.approx(longest / count)


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.97),
                                               (toxicity.document_toxicity, "toxic", 0.95)])
def test_classifiers_on_held_out_documents(spark, data_dir, job, label, least):
    found = job(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    judged = found.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col(label)).cast("int"))
    right = [r[0] for r in judged.collect()]
    assert len(right) > 500 and sum(right) / len(right) >= least


def test_grammar_weighs_clauses():
    # made-up insult, for the test only
    grammar = toxicity.Grammar({"blorp": 4.0})
    plain, aimed, denied, quoted = (grammar.evidence(t)[0] for t in (
        "what a blorp", "you are a blorp", "this is not a blorp", "she wrote blorp"))
    assert aimed > plain > denied > 0 and quoted < aimed
    assert grammar.evidence("you are not here. she said so") == (0.0, 0.0)
    assert grammar.evidence("this isn’t a blorp") == grammar.evidence("this isn't a blorp") == grammar.evidence("this is not a blorp")


def test_classifiers_without_labels_or_text(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {r.score for r in quality.score(docs, quality.train(docs, none)).collect()} == {0.5}
    scores = toxicity.score(docs, toxicity.train(docs, none))
    assert scores.count() == docs.count() and scores.columns.count("score") == 1
    assert quality.keep_good(docs, none).columns == docs.columns


@pytest.mark.parametrize("job", [
    simhash.keep_one_per_group, repeats.without_repeats, mixing.apply_mix, line_dedup.remove_repeated_units,
    piecewise_hash.compare,
    lambda d: decontaminate.without_benchmark(d, d.select(F.col("doc_id").alias("item_id"), "text")), lambda d: html_text.extract(d, "text", "lang"),
    lambda d: url_filter.filter_urls(d, "lang"),
])
def test_empty_tables(docs, job):
    assert job(docs.limit(0)).count() == 0
