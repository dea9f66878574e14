"""Agreement reports and pair scores against direct computations from the pair list."""

import os
from collections import defaultdict

import pytest

from tilewise.plans import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def pairs(spark, root):
    rows = jobs.pair_areas(spark, root).collect()
    out = {}
    for r in rows:
        u = r.union_area
        out[(r.left_line_id, r.right_line_id)] = (r.case_id, r.intersection_area / u if u else None,
                                                  r.left_area, r.right_area, r.intersection_area)
    return out


def test_scores_obey_their_laws(spark, root, pairs):
    jac = {(r.left_line_id, r.right_line_id): r.jaccard for r in jobs.pair_jaccard(spark, root).collect()}
    dice = {(r.left_line_id, r.right_line_id): r.dice for r in jobs.pair_dice(spark, root).collect()}
    assert set(jac) == set(pairs) == set(dice)
    for k, (_, j, a, b, i) in pairs.items():
        assert 0 <= i <= min(a, b) + 1e-9
        assert jac[k] == pytest.approx(j)
        if j is not None:
            assert dice[k] == pytest.approx(2 * j / (1 + j))


def test_best_match(spark, root, pairs):
    objs = jobs.load_objects(spark, root, ["wshed-v1"])
    lefts = {r.line_id for r in objs.select("line_id").collect()}
    best = {}
    for (l, r), (_, j, *_rest) in pairs.items():
        key = (j if j is not None else -1.0, -r)
        if l not in best or key > best[l][0]:
            best[l] = (key, r, j)
    got = {r.left_line_id: (r.right_line_id, r.jaccard) for r in jobs.best_match_jaccard(spark, root).collect()}
    assert set(got) == lefts
    for l in lefts:
        if l in best:
            assert got[l][0] == best[l][1]
            assert got[l][1] == pytest.approx(best[l][2])
        else:
            assert got[l] == (None, None)


def test_unmatched_and_summary(spark, root, pairs):
    objs = jobs.load_objects(spark, root, ["wshed-v1", "unet-v2"]).select("line_id", "algo", "case_id").collect()
    matched = {l for l, _ in pairs} | {r for _, r in pairs}
    want = {o.line_id for o in objs if o.line_id not in matched}
    got = {r.line_id for r in jobs.unmatched_objects(spark, root).collect()}
    assert got == want
    per = defaultdict(lambda: {"wshed-v1": 0, "unet-v2": 0})
    for o in objs:
        per[o.case_id][o.algo] += 1
    summary = {r.case_id: r for r in jobs.algo_agreement_summary(spark, root).collect()}
    assert set(summary) == {c for c, v in per.items() if v["wshed-v1"] and v["unet-v2"]}
    for c, r in summary.items():
        ps = [(k, v) for k, v in pairs.items() if v[0] == c]
        assert (r.n_left, r.n_right, r.n_pairs) == (per[c]["wshed-v1"], per[c]["unet-v2"], len(ps))
        assert r.n_left_matched == len({k[0] for k, _ in ps})
        js = [v[1] for _, v in ps if v[1] is not None]
        assert (r.mean_jaccard is None) == (not js)
        if js:
            assert r.mean_jaccard == pytest.approx(sum(js) / len(js))


def test_heatmap_fill_has_every_tile(spark, root):
    grid = jobs.grid_heatmap(spark, root).groupBy("case_id").count().collect()
    fill = jobs.heatmap_fill(spark, root).groupBy("case_id").count().collect()
    assert {tuple(r) for r in grid} == {tuple(r) for r in fill}


def test_batch_matches_single_pair_heatmap(spark, root):
    # means add up in the order in which rows arrive, so the last digits may differ
    single = {(r.case_id, r.tile_id): (r.rank, round(r.value, 12)) for r in jobs.heatmap_ranked(spark, root).collect()}
    cases = {r.case_id for r in jobs.listed_cases(spark, root).collect()}
    batch = {(r.case_id, r.tile_id): (r.rank, round(r.value, 12)) for r in jobs.heatmap_batch(spark, root).collect()}
    assert batch == {k: v for k, v in single.items() if k[0] in cases}


def test_nucleus_size_summary(spark, root):
    areas = defaultdict(list)
    for r in jobs.object_areas(spark, root).collect():
        if r.area > 0:
            areas[(r.algo, r.case_id)].append(r.area)
    got = {(r.algo, r.case_id): r for r in jobs.nucleus_size_summary(spark, root).collect()}
    assert set(got) == set(areas)
    for k, v in areas.items():
        r = got[k]
        assert r.n_objects == len(v)
        assert r.total_area == pytest.approx(sum(v))
        assert min(v) <= r.p25_area <= r.median_area <= r.p75_area <= max(v)


def test_range_queries_against_direct_checks(spark, root):
    from tilewise.functions.geometry import Geoms, relate_geoms
    from tilewise.functions.wkt import check_geometry

    objs = jobs.load_objects(spark, root, ["unet-v2"]).select("case_id", "line_id", "wkt").collect()
    rois = [r for r in spark.read.parquet(os.path.join(root, "rois.parquet")).collect()
            if None not in (r.xmin, r.ymin, r.xmax, r.ymax) and r.xmin <= r.xmax and r.ymin <= r.ymax]
    pairs = [(roi, o) for roi in rois for o in objs if o.case_id == roi.case_id]
    if not pairs:
        pytest.skip("no usable region of interest")

    def box(r):
        if r.xmin == r.xmax or r.ymin == r.ymax:
            return check_geometry(f"LINESTRING ({r.xmin} {r.ymin},{r.xmax} {r.ymax})")[1]
        return check_geometry(f"POLYGON (({r.xmin} {r.ymin},{r.xmax} {r.ymin},{r.xmax} {r.ymax},"
                              f"{r.xmin} {r.ymax},{r.xmin} {r.ymin}))")[1]

    A = Geoms.from_rings([box(r) for r, _ in pairs]).prepare()
    B = Geoms.from_rings([check_geometry(o.wkt)[1] for _, o in pairs]).prepare()
    hit = relate_geoms(A, B)["intersects"]
    want = {(r.roi_id, o.line_id) for (r, o), h in zip(pairs, hit) if h}
    got = {(r.roi_id, r.line_id) for r in jobs.range_query_rois(spark, root).collect()}
    assert got == want


def test_assign_tiles_and_occupancy_against_direct_checks(spark, root):
    tiles = {}
    for t in jobs.grid_heatmap(spark, root).collect():
        tiles.setdefault(t.case_id, []).append(t)
    objs = jobs.load_objects(spark, root, ["wshed-v1", "unet-v2"]).select(
        "algo", "case_id", "line_id", "xmin", "ymin", "xmax", "ymax").collect()
    want = set()
    for o in objs:
        for t in tiles.get(o.case_id, []):
            if t.xmin <= o.xmax and o.xmin <= t.xmax and t.ymin <= o.ymax and o.ymin <= t.ymax:
                want.add((o.case_id, "left" if o.algo == "wshed-v1" else "right", o.line_id, t.tile_id))
    got = {tuple(r) for r in jobs.assign_tiles(spark, root).collect()}
    assert got == want
    occ = {r.case_id: r for r in jobs.tile_occupancy(spark, root).collect()}
    assert set(occ) == set(tiles)
    for case, r in occ.items():
        rows = [w for w in want if w[0] == case]
        assert r.n_tiles == len(tiles[case])
        assert r.n_left == sum(1 for w in rows if w[1] == "left")
        assert r.n_right == sum(1 for w in rows if w[1] == "right")
        occupied = {w[3] for w in rows}
        both = {w[3] for w in rows if w[1] == "left"} & {w[3] for w in rows if w[1] == "right"}
        assert (r.n_occupied, r.n_both) == (len(occupied), len(both))


def test_nuclei_per_region_against_direct_checks(spark, root):
    from tilewise.functions.geometry import Geoms, satisfies, relate_geoms
    from tilewise.functions.wkt import check_geometry

    objs = jobs.load_objects(spark, root, ["tissue-v1", "unet-v2"]).select(
        "algo", "case_id", "line_id", "wkt").collect()
    regions = [o for o in objs if o.algo == "tissue-v1"]
    nuclei = [o for o in objs if o.algo == "unet-v2"]
    pairs = [(r, n) for r in regions for n in nuclei if r.case_id == n.case_id]
    A = Geoms.from_rings([check_geometry(r.wkt)[1] for r, _ in pairs]).prepare()
    B = Geoms.from_rings([check_geometry(n.wkt)[1] for _, n in pairs]).prepare()
    f = relate_geoms(A, B)
    within, meet = satisfies(f, "contains"), satisfies(f, "intersects")
    want = {r.line_id: [0, 0] for r in regions}
    for (r, _), w, m in zip(pairs, within, meet):
        want[r.line_id][0] += int(w)
        want[r.line_id][1] += int(m)
    got = {r.region_line_id: [r.n_within, r.n_intersecting] for r in jobs.nuclei_per_region(spark, root).collect()}
    assert got == want
    assert all(w <= m for w, m in got.values())
