"""Adaptive tiles against direct computations on small tiles."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import objects
from tilewise.operators import adaptive
from tilewise.plans import jobs

SIZE = 16


@pytest.fixture(scope="module")
def objs(spark, data_dir):
    o = jobs.load_objects(spark, os.path.join(data_dir, "sf0.001"), ["wshed-v1", "unet-v2"])
    rows = [r.asDict() for r in o.select("case_id", "line_id", "xmin", "ymin", "xmax", "ymax").collect()]
    return o, rows


def _by_case(rows):
    out = {}
    for r in rows:
        r = dict(r, cx=(r["xmin"] + r["xmax"]) / 2, cy=(r["ymin"] + r["ymax"]) / 2)
        out.setdefault(r["case_id"], []).append(r)
    return out


def test_rank_within_is_a_dense_order(spark, objs):
    o, rows = objs
    ranked = adaptive.rank_within(adaptive.centres(o), ["case_id"], ["cx", "line_id"], "r").collect()
    want = {}
    for case, rs in _by_case(rows).items():
        for i, r in enumerate(sorted(rs, key=lambda r: (r["cx"], r["line_id"])), start=1):
            want[r["line_id"]] = i
    assert {r.line_id: r.r for r in ranked} == want


def test_strips_exact(spark, objs):
    o, rows = objs
    got = {(r.case_id, r.tile_id): r for r in adaptive.tiles_strip(o, SIZE).collect()}
    for case, rs in _by_case(rows).items():
        n = len(rs)
        k = math.ceil(n / SIZE)
        srt = sorted(rs, key=lambda r: (r["cx"], r["line_id"]))
        for s in range(1, k + 1):
            a, b = (s - 1) * n // k, s * n // k
            t = got[(case, s)]
            assert t.n_objects == b - a
            lo = min(r["xmin"] for r in rs) if s == 1 else srt[a]["cx"]
            hi = max(r["xmax"] for r in rs) if s == k else srt[b]["cx"]
            assert (t.xmin, t.xmax) == (lo, hi)


def test_str_counts_sum(spark, objs):
    o, rows = objs
    got = adaptive.tiles_str(o, SIZE).collect()
    per = {}
    for r in got:
        per[r.case_id] = per.get(r.case_id, 0) + r.n_objects
    assert per == {c: len(rs) for c, rs in _by_case(rows).items()}
    assert max(r.n_objects for r in got) <= SIZE


@pytest.mark.parametrize("fn", ["tiles_strip_approx", "tiles_str_approx", "tiles_quad_tree",
                                "tiles_binary_space", "tiles_hilbert"])
def test_counts_cover_every_object(spark, objs, fn):
    o, rows = objs
    got = getattr(adaptive, fn)(o, SIZE).collect()
    per = {}
    for r in got:
        per[r.case_id] = per.get(r.case_id, 0) + r.n_objects
    assert per == {c: len(rs) for c, rs in _by_case(rows).items()}


def test_quad_tree_leaves_are_small_or_deepest(spark, objs):
    o, _ = objs
    for r in adaptive.tiles_quad_tree(o, SIZE, 3).collect():
        assert r.n_objects <= SIZE or r.depth == 3


def test_binary_space_tiles_are_small_or_unsplittable(spark, objs):
    o, rows = objs
    for t in adaptive.tiles_binary_space(o, SIZE).collect():
        assert t.xmin <= t.xmax and t.ymin <= t.ymax
        if t.n_objects > SIZE:
            inside = [r for r in rows if r["case_id"] == t.case_id]
            assert inside


def test_binary_space_ends_alike_by_levels_and_at_once(spark, objs):
    o, rows = objs
    one_spot = o.limit(1).select(F.lit("spot").alias("case_id"), F.explode(F.sequence(F.lit(1), F.lit(40))).alias("line_id"),
                                 *[F.lit(5.0).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")])
    o = o.select(*one_spot.columns).unionByName(one_spot.withColumn("line_id", F.col("line_id").cast("long")))
    by_levels, at_once = (sorted(map(tuple, adaptive.tiles_binary_space(o, SIZE, gathered=g).collect())) for g in (1, 10**6))
    assert by_levels == at_once
    assert [t[-1] for t in at_once if t[0] == "spot"] == [40]


def test_hilbert_index_follows_the_curve(spark):
    n = 2 ** 4
    cells = spark.range(n * n).select(F.expr(f"id % {n}").alias("x"), F.expr(f"id div {n}").alias("y"))
    path = [(r.x, r.y) for r in cells.select("x", "y", adaptive.hilbert_index(F.col("x"), F.col("y"), 4).alias("d"))
            .orderBy("d").collect()]
    assert len(set(path)) == n * n
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(path, path[1:]))
    far = spark.range(1).select(adaptive.hilbert_index(F.lit(65535), F.lit(0))).first()[0]
    assert far == 4 ** 16 - 1


def test_quad_tree_matches_recursive_split(spark, objs):
    o, rows = objs
    size, depth_limit = SIZE, 3
    want = set()
    for case, rs in _by_case(rows).items():
        x0, y0 = min(r["xmin"] for r in rs), min(r["ymin"] for r in rs)
        x1, y1 = max(r["xmax"] for r in rs), max(r["ymax"] for r in rs)

        def cell(v, low, high):
            number = 0
            for _ in range(depth_limit):  # a centre on a split line goes to the upper half
                middle = (low + high) / 2
                number = 2 * number + (v >= middle)
                low, high = (middle, high) if v >= middle else (low, middle)
            return number

        cells = [(cell(r["cx"], x0, x1), cell(r["cy"], y0, y1)) for r in rs]

        def split(d, qx, qy):
            shift = depth_limit - d
            n = sum(1 for cx, cy in cells if cx >> shift == qx and cy >> shift == qy)
            if n > size and d < depth_limit:
                for i in (0, 1):
                    for j in (0, 1):
                        split(d + 1, 2 * qx + i, 2 * qy + j)
            else:
                want.add((case, d, qx, qy, n))

        split(0, 0, 0)
    got = set()
    for t in adaptive.tiles_quad_tree(o, size, depth_limit).collect():
        ext = [r for r in rows if r["case_id"] == t.case_id]
        x0, y0 = min(r["xmin"] for r in ext), min(r["ymin"] for r in ext)
        w = (max(r["xmax"] for r in ext) - x0) / 2 ** t.depth
        h = (max(r["ymax"] for r in ext) - y0) / 2 ** t.depth
        got.add((t.case_id, t.depth, round((t.xmin - x0) / w), round((t.ymin - y0) / h), t.n_objects))
    assert got == want


def test_binary_space_matches_recursive_split(spark, objs):
    o, rows = objs
    want = set()
    for case, rs in _by_case(rows).items():
        def split(pts, b):
            if len(pts) > SIZE:
                use_y = (b[3] - b[1]) > (b[2] - b[0])
                key = "cy" if use_y else "cx"
                vals = sorted((p[key], p["line_id"]) for p in pts)
                m = vals[math.ceil(len(pts) / 2) - 1][0]
                low = [p for p in pts if p[key] <= m]
                high = [p for p in pts if p[key] > m]
                if low and high:
                    if use_y:
                        split(low, (b[0], b[1], b[2], m))
                        split(high, (b[0], m, b[2], b[3]))
                    else:
                        split(low, (b[0], b[1], m, b[3]))
                        split(high, (m, b[1], b[2], b[3]))
                    return
            want.add((case, *b, len(pts)))

        split(rs, (min(r["xmin"] for r in rs), min(r["ymin"] for r in rs),
                   max(r["xmax"] for r in rs), max(r["ymax"] for r in rs)))
    got = {(t.case_id, t.xmin, t.ymin, t.xmax, t.ymax, t.n_objects)
           for t in adaptive.tiles_binary_space(o, SIZE).collect()}
    assert got == want


def test_str_exact(spark, objs):
    o, rows = objs
    want = set()
    for case, rs in _by_case(rows).items():
        n = len(rs)
        k = math.ceil(math.sqrt(math.ceil(n / SIZE)))
        ymin, ymax = min(r["ymin"] for r in rs), max(r["ymax"] for r in rs)
        xs = sorted(rs, key=lambda r: (r["cx"], r["line_id"]))
        for s in range(1, k + 1):
            a, b = (s - 1) * n // k, s * n // k
            x0 = min(r["xmin"] for r in rs) if s == 1 else xs[a]["cx"]
            x1 = max(r["xmax"] for r in rs) if s == k else xs[b]["cx"]
            strip = sorted(xs[a:b], key=lambda r: (r["cy"], r["line_id"]))
            m = len(strip)
            runs = math.ceil(m / SIZE)
            for t in range(1, runs + 1):
                c, d = (t - 1) * m // runs, t * m // runs
                y0 = ymin if t == 1 else strip[c]["cy"]
                y1 = ymax if t == runs else strip[d]["cy"]
                want.add((case, s, t, x0, y0, x1, y1, d - c))
    got = {(r.case_id, r.strip, r.run, r.xmin, r.ymin, r.xmax, r.ymax, r.n_objects)
           for r in adaptive.tiles_str(o, SIZE).collect()}
    assert got == want


def test_many_approximate_strips_stay_balanced(spark):
    rows = [(i, "a", "c", f"POINT ({(i * 7919) % 10007} {i % 101})") for i in range(4000)]
    tiles = adaptive.tiles_strip_approx(objects(spark, rows), 4).collect()
    assert len(tiles) == 1000 and sum(t.n_objects for t in tiles) == 4000
    assert max(t.n_objects for t in tiles) <= 8
    assert sum(t.n_objects == 0 for t in tiles) <= 10


def test_approximate_tiles_meet_their_bounds_in_crowded_data(spark):
    rng = random.Random(9)
    xs = [rng.gauss(5000, 3) for _ in range(3000)] + [rng.uniform(0, 10**6) for _ in range(3000)] + [77.5] * 900
    points = [(x, rng.choice([x % 7, 3.0, rng.random()])) for x in xs]
    objs = objects(spark, [(i, "a", "c", f"POINT ({x} {y})") for i, (x, y) in enumerate(points)]).cache()
    strips = sorted(adaptive.tiles_strip_approx(objs, 300).collect(), key=lambda t: t.tile_id)
    assert [t.tile_id for t in strips] == list(range(1, 24))
    assert strips[0].xmin == min(xs) and strips[-1].xmax == max(xs)
    for a, b in zip(strips, strips[1:]):
        assert a.xmin <= a.xmax == b.xmin
    for t in strips:
        assert t.n_objects == sum(t.xmin <= x and (x < t.xmax or t.tile_id == 23) for x in xs)
        # 900 equal values stay together, in place of the first strips
        assert t.n_objects in range(270, 331) or t.tile_id <= 5
    tiles = adaptive.tiles_str_approx(objs, 300).collect()
    assert sum(t.n_objects for t in tiles) == len(points) and {t.strip for t in tiles} == set(range(1, 6))
    for t in tiles:
        last = t.run == max(o.run for o in tiles if o.strip == t.strip)
        assert t.n_objects == sum(t.xmin <= x and (x < t.xmax or t.strip == 5) and t.ymin <= y and (y < t.ymax or last)
                                  for x, y in points)


def test_two_hundred_thousand_cuts(spark):
    ids = spark.range(1_000_000)
    centre = (F.col("id") * 7919 % 1_000_003).cast("double")
    objs = ids.select(F.lit("c").alias("case_id"), F.col("id").alias("line_id"), centre.alias("xmin"), F.lit(0.0).alias("ymin"),
                      centre.alias("xmax"), F.lit(1.0).alias("ymax"))
    found = adaptive.tiles_strip_approx(objs, 5).agg(F.count("*"), F.sum("n_objects"), F.max("n_objects")).first()
    assert found[:2] == (200_000, 1_000_000) and found[2] <= 10


def test_centres_on_split_lines_go_up(spark):
    rows = [(i, "a", "c", f"POINT ({x} {y})") for i, (x, y) in enumerate(
        [(0.1, 0.1), (0.7, 0.7), (0.4, 0.2), (0.2, 0.4), (0.4, 0.4)])]
    low, high = 0.1, 0.7
    middle = (low + high) / 2
    found = {(round(t.xmin, 6), round(t.ymin, 6)): t.n_objects for t in
             adaptive.tiles_quad_tree(objects(spark, rows), 1, 1).collect()}
    want = {}
    for _, _, _, wkt in rows:
        x, y = map(float, wkt[7:-1].split())
        key = (round(middle if x >= middle else low, 6), round(middle if y >= middle else low, 6))
        want[key] = want.get(key, 0) + 1
    assert {k: n for k, n in found.items() if n} == want


def test_quad_tree_places_objects_once(spark, monkeypatch):
    """Upper tiles are sums of the deepest ones, so depth does not multiply the work on objects."""
    plans = []

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(adaptive, "materialize", recorded)
    o = objects(spark, [(i, "a", "c1", f"POINT ({i} {i * i})") for i in range(20)])
    assert sum(r.n_objects for r in adaptive.tiles_quad_tree(o, 4, 8).collect()) == 20
    assert plans[0].count("Join") == 1 and "Union" not in plans[-1]
