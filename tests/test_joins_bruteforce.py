"""Grid joins and nearest neighbours against brute force over all same-case pairs."""

import math
import os
import random

import numpy as np
import pytest
from helpers import box, objects
from pyspark.sql import functions as F

from tilewise.functions.geometry import Geoms, satisfies, relate_geoms
from tilewise.operators import join, knn
from tilewise.plans import jobs


def _all_pairs(objs_rows_l, objs_rows_r, envelope_only=True, pad=0.0):
    pairs = []
    for a in objs_rows_l:
        for b in objs_rows_r:
            if a["case_id"] != b["case_id"]:
                continue
            if envelope_only and not (a["xmin"] - pad <= b["xmax"] and b["xmin"] <= a["xmax"] + pad
                                      and a["ymin"] - pad <= b["ymax"] and b["ymin"] <= a["ymax"] + pad):
                continue
            pairs.append((a, b))
    return pairs


def _geoms(rows):
    out = []
    for r in rows:
        g = r["geom"]
        rings, k = [], 0
        for n, code in zip(g["rlen"], g["rcode"]):
            rings.append((code, np.array(g["xs"][k:k + n]), np.array(g["ys"][k:k + n])))
            k += n
        out.append(rings)
    return Geoms.from_rings(out).prepare()


def _rows(df):
    return [r.asDict(recursive=True) for r in df.select(
        "case_id", "line_id", "geom", "xmin", "ymin", "xmax", "ymax").collect()]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("left,right,preds", [
    ("wshed-v1", "unet-v2", ["intersects", "touches", "overlaps", "disjoint", "equals", "crosses"]),
    ("tissue-v1", "unet-v2", ["contains", "intersects", "touches"]),
    ("unet-v2", "tissue-v1", ["within"]),
    ("nucdet-v1", "wshed-v1", ["intersects", "within", "touches"]),
])
def test_predicate_joins_match_brute_force(spark, root, left, right, preds):
    objs = jobs.load_objects(spark, root, [left, right])
    L, R = objs.where(f"algo = '{left}'"), objs.where(f"algo = '{right}'")
    pairs = _all_pairs(_rows(L), _rows(R))
    A, B = _geoms([a for a, _ in pairs]), _geoms([b for _, b in pairs])
    facts = relate_geoms(A, B)
    for p in preds:
        want = {(a["line_id"], b["line_id"]) for (a, b), ok in zip(pairs, satisfies(facts, p)) if ok}
        got = join.spatial_join(L, R, p, keep=("line_id",)).select("left_line_id", "right_line_id").collect()
        got_set = {(r[0], r[1]) for r in got}
        assert len(got) == len(got_set), p
        assert got_set == want, p


def test_contains_is_within_swapped(spark, root):
    c = {(r.left_line_id, r.right_line_id) for r in jobs.join_contains(spark, root).collect()}
    w = {(r.right_line_id, r.left_line_id) for r in jobs.join_within(spark, root).collect()}
    assert c == w


def test_dwithin_and_knn_match_brute_force(spark, root):
    objs = jobs.load_objects(spark, root, ["nucdet-v1", "wshed-v1"])
    L, R = objs.where("algo = 'nucdet-v1'"), objs.where("algo = 'wshed-v1'")
    lr, rr = _rows(L), _rows(R)
    pairs = _all_pairs(lr, rr, envelope_only=False)
    A, B = _geoms([a for a, _ in pairs]), _geoms([b for _, b in pairs])
    dist = relate_geoms(A, B, max_distance=1e9)["distance"]
    d = 10.0
    want = {(a["line_id"], b["line_id"]) for (a, b), x in zip(pairs, dist) if x <= d}
    got = {(r.left_line_id, r.right_line_id) for r in
           join.spatial_join(L, R, "dwithin", distance=d, keep=("line_id",)).collect()}
    assert got == want
    # k nearest with ties broken by right line id
    k = 3
    by_left = {}
    for (a, b), x in zip(pairs, dist):
        by_left.setdefault(a["line_id"], []).append((x, b["line_id"]))
    want_knn = {}
    for lid, cands in by_left.items():
        for rank, (x, rid) in enumerate(sorted(cands)[:k], start=1):
            want_knn[(lid, rank)] = (rid, x)
    got_knn = {(r.left_line_id, r.rank): (r.right_line_id, r.distance) for r in knn.knn_join(L, R, k).collect()}
    assert set(got_knn) == set(want_knn)
    for key, (rid, x) in want_knn.items():
        assert got_knn[key][0] == rid
        assert got_knn[key][1] == pytest.approx(x)
    bounded = {(r.left_line_id, r.rank): r.right_line_id for r in knn.knn_bounded(L, R, k, 20.0).collect()}
    want_b = {}
    for lid, cands in by_left.items():
        for rank, (x, rid) in enumerate(sorted(c for c in cands if c[0] < 20.0)[:k], start=1):
            want_b[(lid, rank)] = rid
    assert bounded == want_b


def test_knn_self_never_pairs_an_object_with_itself(spark, root):
    rows = jobs.knn_self(spark, root).collect()
    assert rows and all(r.left_line_id != r.right_line_id for r in rows)
    assert max(r.rank for r in rows) <= 5


def test_join_self_both_orders(spark, root):
    rows = {(r.left_line_id, r.right_line_id) for r in jobs.join_self(spark, root).collect()}
    assert all(a != b for a, b in rows)
    assert all((b, a) in rows for a, b in rows)


def test_sizes_of_many_classes_on_both_sides(spark):
    rng = random.Random(2)

    def boxes(first, algo, sizes):
        for i in range(150):
            x, y, w, h = rng.randrange(3000), rng.randrange(3000), rng.choice(sizes), rng.choice(sizes)
            yield first + i, algo, "c", (x, y, x + w, y + h)

    left, right = list(boxes(0, "a", (2, 9, 70, 900))), list(boxes(1000, "b", (1, 30, 2500)))
    sides = [objects(spark, [(i, a, c, box(*b)) for i, a, c, b in side]) for side in (left, right)]
    want = {(i, j) for i, _, _, p in left for j, _, _, q in right
            if p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3]}
    found = [(r.left_line_id, r.right_line_id) for r in join.spatial_join(*sides, "intersects").collect()]
    assert len(found) == len(want) and set(found) == want


def test_a_sparse_case_does_not_widen_the_cells_of_a_dense_one(spark):
    rng = random.Random(2)
    rows = [(i, "ab"[i % 2], "dense", box(x := rng.randrange(1000), y := rng.randrange(1000), x + 4, y + 4)) for i in range(6000)]
    rows += [(9000 + i, "ab"[i % 2], "sparse", box(x := rng.randrange(10**7), y := rng.randrange(10**7), x + 9000, y + 9000))
             for i in range(40)]
    objs = objects(spark, rows).cache()
    sides = [objs.where(f"algo = '{a}'").select("case_id", "line_id", "xmin", "ymin", "xmax", "ymax") for a in "ab"]
    levels = {r.case_id: r.log2cs for r in join.grid_statistics(*sides, ["case_id"]).collect()}
    assert levels["dense"] <= 5 < 20 <= levels["sparse"]
    near = knn.safe_radius(objs.where("algo = 'a'"), objs.where("algo = 'b'"), 5).groupBy("case_id").max("_radius")
    reach = {r[0]: r[1] for r in near.collect()}
    # a circle with 5 objects has a radius of 23 in the dense case
    assert reach["dense"] < 200 and reach["sparse"] > 10**6


def test_nearest_objects_of_crowded_and_lonely_places(spark):
    rng = random.Random(5)
    crowd = [(rng.randrange(60), rng.randrange(60)) for _ in range(300)] + [(7, 7)] * 30
    lonely = [(rng.randrange(10**5), rng.randrange(10**5)) for _ in range(60)]
    rows = [(i, "ab"[i % 2], "c", f"POINT ({x} {y})") for i, (x, y) in enumerate(crowd + lonely)]
    rows += [(900, "a", "one", "POINT (1 1)"), (901, "b", "one", "POINT (5 4)"), (902, "a", "none", "POINT (1 1)")]
    objs = objects(spark, rows).cache()
    point = {i: tuple(map(int, w[7:-1].split())) for i, _, _, w in rows}
    for exclude, left, right in ((False, "a", "b"), (True, "ab", "ab")):
        L, R = (objs.where(F.col("algo").isin(*side)) for side in (left, right))
        got = {}
        for r in knn.knn_join(L, R, 4, exclude_self=exclude).collect():
            got.setdefault(r.left_line_id, []).append((r.distance, r.right_line_id))
        for i, algo, case, _ in rows:
            if algo in left:
                others = sorted((math.dist(point[i], point[j]), j) for j, b, c, _ in rows
                                if b in right and c == case and not (exclude and i == j))[:4]
                found = sorted(got.get(i, []))
                assert [j for _, j in found] == [j for _, j in others]
